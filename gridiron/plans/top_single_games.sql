-- The ten best single-game passing performances among played current QB rows.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1 AND games_played = 1
), g AS (
  SELECT player_id, name, season, season_type, week, game_date,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS passing_yards,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS td_passes
  FROM cur
)
SELECT CAST(row_number() OVER (ORDER BY passing_yards DESC, player_id, game_date NULLS LAST, season_type, week) AS INTEGER) AS rank,
  player_id, name, season, season_type, week, game_date, passing_yards, td_passes
FROM g WHERE passing_yards IS NOT NULL
ORDER BY rank LIMIT 10
