-- Games above every earlier date's best and equal to their own date's best, per position.
WITH g AS (
  SELECT 'qb_game_logs' AS table_name, player_id, season, season_type, week, game_date, games_played, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS yards
  FROM (FROM qb_game_logs QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) = 1)
  UNION ALL SELECT 'rb_game_logs' AS table_name, player_id, season, season_type, week, game_date, games_played, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS yards
  FROM (FROM rb_game_logs QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) = 1)
  UNION ALL SELECT 'wr_game_logs' AS table_name, player_id, season, season_type, week, game_date, games_played, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(receiving_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS yards
  FROM (FROM wr_game_logs QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) = 1)
), k AS (SELECT * FROM g WHERE games_played = 1 AND game_date IS NOT NULL AND yards IS NOT NULL),
r AS (
  SELECT *, max(yards) OVER (PARTITION BY table_name ORDER BY game_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous,
    max(yards) OVER (PARTITION BY table_name, game_date) AS best
  FROM k
), s AS (SELECT * FROM r WHERE yards = best AND (previous IS NULL OR yards > previous))
SELECT table_name, player_id, season, season_type, week, game_date, yards, previous,
  CAST((SELECT min(t.game_date) FROM s t WHERE t.table_name = s.table_name AND t.game_date > s.game_date) - game_date AS INTEGER) AS days_stood
FROM s
