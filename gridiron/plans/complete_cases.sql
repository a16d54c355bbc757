-- Cleaned QB games whose four correlated stats all hold numbers, as doubles.
WITH n AS (
  SELECT name,
    TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS py,
    TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS td,
    TRY_CAST(NULLIF(regexp_extract(ints, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS it,
    TRY_CAST(NULLIF(regexp_extract(sacks, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS sk
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
)
SELECT name, py AS passing_yards, td AS td_passes, it AS ints, sk AS sacks
FROM n WHERE py IS NOT NULL AND td IS NOT NULL AND it IS NOT NULL AND sk IS NOT NULL
