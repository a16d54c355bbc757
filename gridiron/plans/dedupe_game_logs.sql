-- Rows in, distinct game keys out (NULL matching NULL), and rows removed, per game-log table.
SELECT 'qb_game_logs' AS table_name, count(*) AS rows_in,
  (SELECT count(*) FROM (SELECT DISTINCT player_id, season, season_type, week, game_date FROM qb_game_logs)) AS rows_out,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT player_id, season, season_type, week, game_date FROM qb_game_logs)) AS rows_removed
FROM qb_game_logs
UNION ALL
SELECT 'rb_game_logs', count(*),
  (SELECT count(*) FROM (SELECT DISTINCT player_id, season, season_type, week, game_date FROM rb_game_logs)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT player_id, season, season_type, week, game_date FROM rb_game_logs))
FROM rb_game_logs
UNION ALL
SELECT 'wr_game_logs', count(*),
  (SELECT count(*) FROM (SELECT DISTINCT player_id, season, season_type, week, game_date FROM wr_game_logs)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT player_id, season, season_type, week, game_date FROM wr_game_logs))
FROM wr_game_logs
