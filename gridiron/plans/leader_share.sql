-- Each of the ten TD-pass leaders' share of the leaders' combined total, in percent.
WITH totals AS (
  SELECT name,
    CAST(sum(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS BIGINT) AS total
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL GROUP BY name
), top AS (SELECT * FROM totals ORDER BY total DESC NULLS LAST, name LIMIT 10)
SELECT name, total, CAST(total AS DOUBLE) / NULLIF(sum(total) OVER (), 0) * 100 AS share_pct FROM top
