-- Per QB and season type over current rows (latest loaded_at per game): games, starts, stat sums.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1
), n AS (
  SELECT player_id, season, season_type, games_played, games_started,
    list_transform([passes_completed, passes_attempted, passing_yards, td_passes, ints, rushing_yards],
      lambda x: TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(x, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS v
  FROM cur
)
SELECT player_id, season, season_type,
  count(*) FILTER (WHERE games_played = 1) AS games,
  count(*) FILTER (WHERE games_started = 1) AS starts,
  CAST(sum(v[1]) AS BIGINT) AS completions, CAST(sum(v[2]) AS BIGINT) AS attempts,
  CAST(sum(v[3]) AS BIGINT) AS passing_yards, CAST(sum(v[4]) AS BIGINT) AS td_passes,
  CAST(sum(v[5]) AS BIGINT) AS ints, CAST(sum(v[6]) AS BIGINT) AS rushing_yards
FROM n GROUP BY player_id, season, season_type
