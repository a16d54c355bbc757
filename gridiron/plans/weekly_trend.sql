-- Passing yards of the name 'Quarrow, Dell' by week number: mean and a 95% normal band.
WITH g AS (
  SELECT week,
    TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS y
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL AND name = 'Quarrow, Dell'
), w AS (
  SELECT week, count(y) AS n, avg(y) AS mean, stddev_samp(y) AS sd FROM g
  WHERE week IS NOT NULL AND y IS NOT NULL GROUP BY week
)
SELECT week, n, mean,
  CASE WHEN n >= 2 THEN mean - 1.96 * sd / sqrt(n) END AS ci_low,
  CASE WHEN n >= 2 THEN mean + 1.96 * sd / sqrt(n) END AS ci_high
FROM w
