-- The project's passer rating per cleaned QB game: no clamp, interception percentage times 25.
WITH n AS (
  SELECT name,
    TRY_CAST(NULLIF(regexp_extract(passes_completed, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS cmp,
    TRY_CAST(NULLIF(regexp_extract(passes_attempted, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS att,
    TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS yds,
    TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS td,
    TRY_CAST(NULLIF(regexp_extract(ints, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS it
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
)
SELECT name,
  ((cmp * 100.0 / NULLIF(att, 0) - 30) / 20 + (yds * 1.0 / NULLIF(att, 0) - 3) / 4
   + (td * 100.0 / NULLIF(att, 0)) / 5 + 2.375 - 25 * (it * 100.0 / NULLIF(att, 0))) * 100 / 6 AS passer_rating
FROM n
