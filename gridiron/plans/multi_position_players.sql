-- Player ids present in at least two of the three game-log tables, with row counts per table.
WITH ids AS (
  SELECT 'qb' AS t, player_id FROM qb_game_logs
  UNION ALL SELECT 'rb', player_id FROM rb_game_logs
  UNION ALL SELECT 'wr', player_id FROM wr_game_logs
), c AS (
  SELECT player_id,
    count(*) FILTER (WHERE t = 'qb') AS qb_rows, count(*) FILTER (WHERE t = 'rb') AS rb_rows,
    count(*) FILTER (WHERE t = 'wr') AS wr_rows
  FROM ids GROUP BY player_id
)
SELECT player_id, qb_rows > 0 AS in_qb, rb_rows > 0 AS in_rb, wr_rows > 0 AS in_wr, qb_rows, rb_rows, wr_rows
FROM c WHERE (qb_rows > 0)::INT + (rb_rows > 0)::INT + (wr_rows > 0)::INT >= 2
