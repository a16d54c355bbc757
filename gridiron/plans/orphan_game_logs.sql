-- Per game-log table: rows, rows whose player id has no profile, and the distinct such ids.
WITH r AS (
  SELECT 'qb_game_logs' AS table_name, player_id FROM qb_game_logs
  UNION ALL SELECT 'rb_game_logs', player_id FROM rb_game_logs
  UNION ALL SELECT 'wr_game_logs', player_id FROM wr_game_logs
)
SELECT table_name, count(*) AS rows,
  count(*) FILTER (WHERE player_id NOT IN (SELECT player_id FROM players)) AS orphan_rows,
  count(DISTINCT player_id) FILTER (WHERE player_id NOT IN (SELECT player_id FROM players)) AS orphan_players
FROM r GROUP BY table_name
