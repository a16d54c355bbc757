-- Top 10 names by total td_passes over cleaned qb_game_logs rows; NULL totals last, ties by name.
SELECT name,
  CAST(sum(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS BIGINT) AS total
FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
GROUP BY name ORDER BY total DESC NULLS LAST, name LIMIT 10
