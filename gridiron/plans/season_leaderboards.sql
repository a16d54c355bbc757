-- Per season, QB ids ranked by regular-season passing yards (current rows); rank with ties, rank <= 10.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1 AND season_type = 'Regular Season'
), totals AS (
  SELECT season, player_id,
    CAST(sum(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS BIGINT) AS total
  FROM cur GROUP BY season, player_id
), ranked AS (
  SELECT season, player_id, total, CAST(rank() OVER (PARTITION BY season ORDER BY total DESC) AS INTEGER) AS rank
  FROM totals WHERE total IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
