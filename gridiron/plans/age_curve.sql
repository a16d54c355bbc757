-- Played QB games (current rows) by the player's age in completed years at game time.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1 AND games_played = 1 AND game_date IS NOT NULL
), g AS (
  SELECT cur.player_id,
    CAST(year(game_date) - year(birth_date)
      - CASE WHEN month(game_date) < month(birth_date)
               OR (month(game_date) = month(birth_date) AND day(game_date) < day(birth_date)) THEN 1 ELSE 0 END AS INTEGER) AS age,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS py,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS td
  FROM cur JOIN players p ON cur.player_id = p.player_id WHERE p.birth_date IS NOT NULL
)
SELECT age, count(*) AS games, count(DISTINCT player_id) AS players, avg(py) AS mean_passing_yards, avg(td) AS mean_td_passes
FROM g GROUP BY age
