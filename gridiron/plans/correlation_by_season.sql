-- The four-stat Pearson matrix per season over complete cleaned QB games, with the games used.
WITH n AS (
  SELECT season,
    TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS passing_yards,
    TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS td_passes,
    TRY_CAST(NULLIF(regexp_extract(ints, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS ints,
    TRY_CAST(NULLIF(regexp_extract(sacks, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS sacks
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
), c AS (
  SELECT * FROM n WHERE passing_yards IS NOT NULL AND td_passes IS NOT NULL AND ints IS NOT NULL AND sacks IS NOT NULL
), long AS (
  SELECT season, s.x, s.y, s.a, s.b FROM c, LATERAL (VALUES
    ('passing_yards', 'passing_yards', passing_yards, passing_yards), ('passing_yards', 'td_passes', passing_yards, td_passes),
    ('passing_yards', 'ints', passing_yards, ints), ('passing_yards', 'sacks', passing_yards, sacks),
    ('td_passes', 'passing_yards', td_passes, passing_yards), ('td_passes', 'td_passes', td_passes, td_passes),
    ('td_passes', 'ints', td_passes, ints), ('td_passes', 'sacks', td_passes, sacks),
    ('ints', 'passing_yards', ints, passing_yards), ('ints', 'td_passes', ints, td_passes),
    ('ints', 'ints', ints, ints), ('ints', 'sacks', ints, sacks),
    ('sacks', 'passing_yards', sacks, passing_yards), ('sacks', 'td_passes', sacks, td_passes),
    ('sacks', 'ints', sacks, ints), ('sacks', 'sacks', sacks, sacks)) s(x, y, a, b)
)
SELECT season, x, y,
  CASE WHEN stddev_pop(a) > 0 AND stddev_pop(b) > 0 THEN covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)) END AS corr,
  count(*) AS games
FROM long GROUP BY season, x, y
