-- Rows read, accepted (name and yard cell present) and quarantined, per game-log table.
SELECT 'qb_game_logs' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE name IS NOT NULL AND passing_yards IS NOT NULL) AS rows_accepted,
  count(*) FILTER (WHERE name IS NULL OR passing_yards IS NULL) AS rows_quarantined
FROM qb_game_logs
UNION ALL
SELECT 'rb_game_logs', count(*), count(*) FILTER (WHERE name IS NOT NULL AND rushing_yards IS NOT NULL),
  count(*) FILTER (WHERE name IS NULL OR rushing_yards IS NULL)
FROM rb_game_logs
UNION ALL
SELECT 'wr_game_logs', count(*), count(*) FILTER (WHERE name IS NOT NULL AND receiving_yards IS NOT NULL),
  count(*) FILTER (WHERE name IS NULL OR receiving_yards IS NULL)
FROM wr_game_logs
