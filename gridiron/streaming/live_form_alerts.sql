-- Games over three deviations from the player's other games that were loaded earlier, each by its latest such version.
WITH cells AS (
  SELECT 'qb_game_logs' AS table_name, player_id, season, season_type, week, game_date, loaded_at, games_played, passing_yards AS cell FROM qb_game_logs
  UNION ALL SELECT 'rb_game_logs', player_id, season, season_type, week, game_date, loaded_at, games_played, rushing_yards FROM rb_game_logs
  UNION ALL SELECT 'wr_game_logs', player_id, season, season_type, week, game_date, loaded_at, games_played, receiving_yards FROM wr_game_logs
), v AS (
  SELECT table_name, player_id, season, season_type, week, game_date, loaded_at,
    CAST(min(trunc(TRY_CAST(NULLIF(regexp_extract(cell, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE))) AS INTEGER) AS yards
  FROM cells WHERE games_played = 1 GROUP BY ALL HAVING yards IS NOT NULL
), k AS (SELECT *, row_number() OVER () AS id, row(season, season_type, week, game_date) AS game FROM v
), prior AS (
  SELECT a.id, b.game, arg_max(b.yards, b.loaded_at) AS y FROM k a JOIN k b
    ON a.table_name = b.table_name AND a.player_id = b.player_id AND b.loaded_at < a.loaded_at AND a.game IS DISTINCT FROM b.game
  GROUP BY a.id, b.game
), form AS (SELECT id, count(*) AS prior_games, avg(y) AS prior_mean, stddev_samp(y) AS prior_deviation FROM prior GROUP BY id)
SELECT table_name, player_id, season, season_type, week, game_date, loaded_at, yards, prior_games, prior_mean, prior_deviation
FROM k JOIN form USING (id) WHERE prior_games >= 8 AND abs(yards - prior_mean) > 3 * prior_deviation
