-- Total yards in the three tables' current rows by players of each normalised college.
WITH cur AS (
  SELECT player_id, games_played, passing_yards AS a, rushing_yards AS b FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1
  UNION ALL
  SELECT player_id, games_played, rushing_yards, receiving_yards FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM rb_game_logs) WHERE r = 1
  UNION ALL
  SELECT player_id, games_played, rushing_yards, receiving_yards FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM wr_game_logs) WHERE r = 1
), y AS (
  SELECT player_id, games_played,
    coalesce(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(a, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER), 0)
    + coalesce(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(b, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER), 0) AS yards
  FROM cur
), c AS (
  SELECT y.*, lower(trim(regexp_replace(p.college, '\s+', ' ', 'g'))) AS college
  FROM y JOIN players p ON y.player_id = p.player_id WHERE p.college IS NOT NULL
)
SELECT college, count(DISTINCT player_id) AS players, count(*) FILTER (WHERE games_played = 1) AS games,
  CAST(sum(yards) AS BIGINT) AS total_yards
FROM c GROUP BY college
