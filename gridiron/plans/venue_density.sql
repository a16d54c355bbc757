-- Per venue text: kernel density of cleaned-QB passing yards on 100 points over [min-2h, max+2h], with quartiles.
WITH v AS (
  SELECT home_or_away AS venue,
    CAST(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS DOUBLE) AS y
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
), vv AS (SELECT * FROM v WHERE venue IS NOT NULL AND y IS NOT NULL),
s AS (
  SELECT venue, count(*) AS n, min(y) AS mn, max(y) AS mx, stddev_samp(y) AS sd,
    stddev_samp(y) * pow(count(*), -0.2) AS h,
    quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3
  FROM vv GROUP BY venue
), grid AS (
  SELECT venue, CAST(i AS INTEGER) AS point, (mn - 2 * h) + ((mx + 2 * h) - (mn - 2 * h)) * i / 99 AS x, n, h, q1, median, q3
  FROM s, range(0, 100) r(i) WHERE n >= 2 AND sd > 0
)
SELECT grid.venue, point, x,
  sum(exp(-((x - y) / h) * ((x - y) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density, n, q1, median, q3
FROM grid JOIN vv ON grid.venue = vv.venue
GROUP BY grid.venue, point, x, n, h, q1, median, q3
