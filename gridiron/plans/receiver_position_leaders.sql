-- Receiving-yards leaders (current rows) per trimmed, upper-cased listed position; ties by player id.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM wr_game_logs) WHERE r = 1
), t AS (
  SELECT upper(trim(position)) AS position, player_id,
    CAST(sum(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(receiving_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS BIGINT) AS total
  FROM cur GROUP BY 1, 2
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY position ORDER BY total DESC, player_id) AS INTEGER) AS rank
  FROM t WHERE total IS NOT NULL
)
SELECT position, player_id, total, rank FROM k WHERE rank <= 10
