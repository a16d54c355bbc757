-- Every QB row with its integer stats typed; placeholders and junk become NULL.
WITH cells AS (
  SELECT player_id, name, season, season_type, week,
    [passes_completed, passes_attempted, passing_yards, td_passes, ints, sacks,
     rushing_attempts, rushing_yards, rushing_tds, fumbles] AS raw
  FROM qb_game_logs
), typed AS (
  SELECT player_id, name, season, season_type, week,
    list_transform(raw, lambda x: TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(x, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS v
  FROM cells
)
SELECT player_id, name, season, season_type, week,
  v[1] AS passes_completed, v[2] AS passes_attempted, v[3] AS passing_yards, v[4] AS td_passes,
  v[5] AS ints, v[6] AS sacks, v[7] AS rushing_attempts, v[8] AS rushing_yards, v[9] AS rushing_tds,
  v[10] AS fumbles
FROM typed
