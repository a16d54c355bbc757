-- The five QB clustering features per cleaned game, zero-filled and standardized to population z-scores.
WITH f AS (
  SELECT name,
    coalesce(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE), 0) AS a,
    coalesce(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE), 0) AS b,
    coalesce(TRY_CAST(NULLIF(regexp_extract(ints, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE), 0) AS c,
    coalesce(TRY_CAST(NULLIF(regexp_extract(passer_rating, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE), 0) AS d,
    coalesce(TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE), 0) AS e
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
), s AS (
  SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(b) AS mb, stddev_pop(b) AS sb, avg(c) AS mc, stddev_pop(c) AS sc,
    avg(d) AS md, stddev_pop(d) AS sd, avg(e) AS me, stddev_pop(e) AS se FROM f
)
SELECT name,
  coalesce((a - ma) / NULLIF(sa, 0), 0) AS z_passing_yards, coalesce((b - mb) / NULLIF(sb, 0), 0) AS z_td_passes,
  coalesce((c - mc) / NULLIF(sc, 0), 0) AS z_ints, coalesce((d - md) / NULLIF(sd, 0), 0) AS z_passer_rating,
  coalesce((e - me) / NULLIF(se, 0), 0) AS z_rushing_yards
FROM f, s
