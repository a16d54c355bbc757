-- Twenty equal-width bins of QB rushing yards over cleaned QB rows; last bin closed, empty bins kept.
WITH v AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS y
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
), b AS (
  SELECT CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS lo,
         CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS hi
  FROM v HAVING count(y) > 0
), bins AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + (hi - lo) / 20 * (i - 1) AS low, lo + (hi - lo) / 20 * i AS high
  FROM b, range(1, 21) r(i)
)
SELECT bin, low, high,
  (SELECT count(*) FROM v WHERE y >= low AND (y < high OR (bin = 20 AND y <= high))) AS n
FROM bins
