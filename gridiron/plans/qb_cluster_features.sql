-- The five QB clustering features per cleaned game, unscaled; anything that is not a number is 0.
SELECT name,
  coalesce(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE), 0) AS passing_yards,
  coalesce(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE), 0) AS td_passes,
  coalesce(TRY_CAST(NULLIF(regexp_extract(ints, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE), 0) AS ints,
  coalesce(TRY_CAST(NULLIF(regexp_extract(passer_rating, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE), 0) AS passer_rating,
  coalesce(TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE), 0) AS rushing_yards
FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
