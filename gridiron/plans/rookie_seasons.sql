-- Each QB id's first regular season with a played game (current rows): its totals and the profile debut.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1 AND season_type = 'Regular Season' AND games_played = 1
), f AS (SELECT player_id, min(season) AS first_season FROM cur GROUP BY player_id),
t AS (
  SELECT f.player_id, f.first_season, count(*) AS games,
    CAST(sum(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS BIGINT) AS passing_yards,
    CAST(sum(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS BIGINT) AS td_passes,
    CAST(sum(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(ints, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS BIGINT) AS ints
  FROM f JOIN cur ON f.player_id = cur.player_id AND f.first_season = cur.season
  GROUP BY f.player_id, f.first_season
)
SELECT t.player_id, first_season, p.debut_season AS profile_debut, games, passing_yards, td_passes, ints
FROM t LEFT JOIN players p ON t.player_id = p.player_id
