-- How many cleaned QB games had each (passing yards, TD passes) pair of numbers.
WITH g AS (
  SELECT
    TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS x,
    TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS y
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
)
SELECT x AS passing_yards, y AS td_passes, count(*) AS games FROM g
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y
