-- Per cleaned wr game: receiving_tds / receptions * 100.0 (NULL for a missing number or a zero denominator).
WITH n AS (
  SELECT name,
    TRY_CAST(NULLIF(regexp_extract(receiving_tds, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS a,
    TRY_CAST(NULLIF(regexp_extract(receptions, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS b
  FROM wr_game_logs WHERE name IS NOT NULL AND receiving_yards IS NOT NULL
)
SELECT name, CAST(a AS DOUBLE) * 100.0 / NULLIF(b, 0) AS td_percentage FROM n
