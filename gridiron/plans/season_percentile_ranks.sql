-- Exact percentile rank of each played current QB game within its season by passing yards.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1 AND games_played = 1
), g AS (
  SELECT player_id, season, season_type, week, game_date,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS passing_yards
  FROM cur
)
SELECT player_id, season, season_type, week, game_date, passing_yards,
  coalesce(percent_rank() OVER (PARTITION BY season ORDER BY passing_yards), 0.0) AS pct_rank
FROM g WHERE passing_yards IS NOT NULL
