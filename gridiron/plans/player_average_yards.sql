-- Every QB name's mean passing yards over cleaned rows (NULL numbers skipped).
SELECT name,
  avg(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS avg_yards
FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
GROUP BY name
