-- Cleaned rows of the three game-log tables: name and yard cell present, yard cell as an int
-- (trimmed sign-digits-point text, truncated toward zero; anything else NULL).
SELECT 'qb_game_logs' AS table_name, player_id, name, season, season_type, week, game_date,
       TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS yards
FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
UNION ALL
SELECT 'rb_game_logs', player_id, name, season, season_type, week, game_date,
       TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)
FROM rb_game_logs WHERE name IS NOT NULL AND rushing_yards IS NOT NULL
UNION ALL
SELECT 'wr_game_logs', player_id, name, season, season_type, week, game_date,
       TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(receiving_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)
FROM wr_game_logs WHERE name IS NOT NULL AND receiving_yards IS NOT NULL
