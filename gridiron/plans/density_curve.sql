-- Gaussian kernel density (Scott bandwidth) of cleaned-QB rushing yards on 200 points from min to max.
WITH v AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS y
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
), s AS (
  SELECT count(y) AS n, min(y) AS mn, max(y) AS mx, stddev_samp(y) * pow(count(y), -0.2) AS h FROM v
), grid AS (
  SELECT CAST(i AS INTEGER) AS point, mn + (mx - mn) * i / 199 AS x, n, h, mn, mx
  FROM s, range(0, 200) r(i) WHERE n >= 2 AND h > 0
)
SELECT point, x,
  sum(exp(-((x - y) / h) * ((x - y) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density,
  sum(exp(-((x - y) / h) * ((x - y) / h) / 2)) / (n * h * sqrt(2 * pi())) * n * (mx - mn) / 20 AS expected_count
FROM grid, v WHERE v.y IS NOT NULL
GROUP BY point, x, n, h, mn, mx
