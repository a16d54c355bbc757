-- Every QB name's sample standard deviation of passing yards over cleaned rows.
SELECT name,
  stddev_samp(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS consistency
FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
GROUP BY name
