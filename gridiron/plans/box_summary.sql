-- Box-plot numbers of cleaned QB passing yards: linear quartiles, 1.5 IQR fences, whiskers, outliers.
WITH v AS (
  SELECT CAST(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS DOUBLE) AS y
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
), q AS (
  SELECT count(y) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3
  FROM v
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT n, q1, median, q3,
  (SELECT min(y) FROM v WHERE y >= f.lo) AS whisker_low,
  (SELECT max(y) FROM v WHERE y <= f.hi) AS whisker_high,
  CASE WHEN n > 0 THEN (SELECT count(*) FROM v WHERE y < f.lo OR y > f.hi) END AS n_outliers
FROM f
