-- Per table and season after loading everything: distinct game keys and all input rows.
WITH r AS (
  SELECT 'qb_game_logs' AS table_name, player_id, season, season_type, week, game_date FROM qb_game_logs
  UNION ALL SELECT 'rb_game_logs', player_id, season, season_type, week, game_date FROM rb_game_logs
  UNION ALL SELECT 'wr_game_logs', player_id, season, season_type, week, game_date FROM wr_game_logs
)
SELECT table_name, season,
  count(DISTINCT (player_id, season, season_type, week, game_date)) AS games,
  count(*) AS rows_read
FROM r GROUP BY table_name, season
