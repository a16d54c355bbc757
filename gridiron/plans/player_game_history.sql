-- All cleaned QB games of the name 'Quarrow, Dell' (exact match).
SELECT player_id, season, season_type, week, game_date, home_or_away, opponent, outcome,
  TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS passing_yards,
  TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS td_passes
FROM qb_game_logs
WHERE name IS NOT NULL AND passing_yards IS NOT NULL AND name = 'Quarrow, Dell'
