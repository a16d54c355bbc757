-- Per played QB game (current rows, known date): mean passing yards over it and the 3 games before.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1 AND games_played = 1 AND game_date IS NOT NULL
), g AS (
  SELECT player_id, game_date, season, season_type, week,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS passing_yards
  FROM cur
)
SELECT player_id, game_date, season, season_type, week, passing_yards,
  avg(passing_yards) OVER w AS rolling_mean,
  CAST(count(*) OVER w AS INTEGER) AS window_games
FROM g
WINDOW w AS (PARTITION BY player_id ORDER BY game_date, season_type, week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
