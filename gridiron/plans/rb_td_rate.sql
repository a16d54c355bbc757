-- Per cleaned rb game: rushing_tds / rushing_attempts * 100.0 (NULL for a missing number or a zero denominator).
WITH n AS (
  SELECT name,
    TRY_CAST(NULLIF(regexp_extract(rushing_tds, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS a,
    TRY_CAST(NULLIF(regexp_extract(rushing_attempts, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS b
  FROM rb_game_logs WHERE name IS NOT NULL AND rushing_yards IS NOT NULL
)
SELECT name, CAST(a AS DOUBLE) * 100.0 / NULLIF(b, 0) AS td_rate FROM n
