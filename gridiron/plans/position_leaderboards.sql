-- The seven fixed top-10 boards over cleaned tables: (stat, position, name, total).
WITH cells AS (
  SELECT 'QB' AS position, name, s.stat, s.raw
  FROM qb_game_logs,
    LATERAL (VALUES ('td_passes', td_passes), ('passing_yards', passing_yards), ('rushing_yards', rushing_yards)) s(stat, raw)
  WHERE name IS NOT NULL AND passing_yards IS NOT NULL
  UNION ALL
  SELECT 'WR', name, s.stat, s.raw
  FROM wr_game_logs,
    LATERAL (VALUES ('receptions', receptions), ('receiving_yards', receiving_yards), ('receiving_tds', receiving_tds)) s(stat, raw)
  WHERE name IS NOT NULL AND receiving_yards IS NOT NULL
  UNION ALL
  SELECT 'RB', name, 'rushing_tds', rushing_tds
  FROM rb_game_logs WHERE name IS NOT NULL AND rushing_yards IS NOT NULL
), totals AS (
  SELECT stat, position, name,
    CAST(sum(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(raw, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS BIGINT) AS total
  FROM cells GROUP BY stat, position, name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY position, stat ORDER BY total DESC NULLS LAST, name) AS r FROM totals
)
SELECT stat, position, name, total FROM ranked WHERE r <= 10
