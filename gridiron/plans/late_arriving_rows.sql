-- Per table and season: rows with a game date, rows loaded more than 30 days after it, worst delay in days.
WITH r AS (
  SELECT 'qb_game_logs' AS table_name, season, game_date, loaded_at FROM qb_game_logs
  UNION ALL SELECT 'rb_game_logs', season, game_date, loaded_at FROM rb_game_logs
  UNION ALL SELECT 'wr_game_logs', season, game_date, loaded_at FROM wr_game_logs
), d AS (
  SELECT table_name, season,
    (epoch_us(loaded_at) - CAST(date_diff('day', DATE '1970-01-01', game_date) AS BIGINT) * 86400000000) / 86400000000.0 AS delay
  FROM r WHERE game_date IS NOT NULL
)
SELECT table_name, season, count(*) AS rows, count(*) FILTER (WHERE delay > 30) AS late_rows, max(delay) AS max_delay_days
FROM d GROUP BY table_name, season
