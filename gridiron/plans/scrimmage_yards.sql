-- Rushing plus receiving yards per player id and season across the three tables' current rows.
WITH cur AS (
  SELECT 'qb' AS t, player_id, season, rushing_yards AS ry, NULL AS rec FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1
  UNION ALL
  SELECT 'rb', player_id, season, rushing_yards, receiving_yards FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM rb_game_logs) WHERE r = 1
  UNION ALL
  SELECT 'wr', player_id, season, rushing_yards, receiving_yards FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM wr_game_logs) WHERE r = 1
), n AS (
  SELECT t, player_id, season,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(ry, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS ry,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(rec, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS rec
  FROM cur
), s AS (
  SELECT player_id, season, CAST(coalesce(sum(ry), 0) AS BIGINT) AS rushing_yards,
    CAST(coalesce(sum(rec), 0) AS BIGINT) AS receiving_yards, CAST(count(DISTINCT t) AS INTEGER) AS tables
  FROM n GROUP BY player_id, season
)
SELECT player_id, season, rushing_yards, receiving_yards, rushing_yards + receiving_yards AS scrimmage_yards, tables FROM s
