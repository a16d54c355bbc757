-- Yards in the first game back after a run of games sat out, against the mean of the season's games before it.
WITH g AS (
  SELECT 'qb_game_logs' AS table_name, player_id, season, season_type, week, game_date, games_played, loaded_at, passing_yards AS cell FROM qb_game_logs
  UNION ALL SELECT 'rb_game_logs', player_id, season, season_type, week, game_date, games_played, loaded_at, rushing_yards FROM rb_game_logs
  UNION ALL SELECT 'wr_game_logs', player_id, season, season_type, week, game_date, games_played, loaded_at, receiving_yards FROM wr_game_logs
), cur AS (
  SELECT *, trunc(TRY_CAST(NULLIF(regexp_extract(cell, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS y FROM g
  WHERE game_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) = 1
), o AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, player_id, season ORDER BY game_date, season_type, week NULLS FIRST) AS i FROM cur
), played AS (
  SELECT *, lag(i) OVER (PARTITION BY table_name, player_id, season ORDER BY i) AS last_i,
    avg(y) OVER (PARTITION BY table_name, player_id, season ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS x
  FROM o WHERE games_played = 1
)
SELECT table_name, CAST(i - last_i - 1 AS INTEGER) AS missed, count(*) AS absences, count(x + y) AS compared,
  avg(x) FILTER (WHERE y IS NOT NULL) AS mean_before, avg(y) FILTER (WHERE x IS NOT NULL) AS mean_after,
  stddev_samp(y - x) / sqrt(count(x + y)) AS standard_error
FROM played WHERE i - last_i > 1 GROUP BY ALL
