-- Games with two or more distinct row versions, with the yard text of the earliest and latest version.
  SELECT 'qb_game_logs' AS table_name, player_id, season, season_type, week, game_date,
    count(*) AS versions, arg_min_null(passing_yards, loaded_at) AS first_yards, arg_max_null(passing_yards, loaded_at) AS last_yards,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM (SELECT DISTINCT * FROM qb_game_logs)
  GROUP BY player_id, season, season_type, week, game_date HAVING count(*) >= 2
UNION ALL
  SELECT 'rb_game_logs' AS table_name, player_id, season, season_type, week, game_date,
    count(*) AS versions, arg_min_null(rushing_yards, loaded_at) AS first_yards, arg_max_null(rushing_yards, loaded_at) AS last_yards,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM (SELECT DISTINCT * FROM rb_game_logs)
  GROUP BY player_id, season, season_type, week, game_date HAVING count(*) >= 2
UNION ALL
  SELECT 'wr_game_logs' AS table_name, player_id, season, season_type, week, game_date,
    count(*) AS versions, arg_min_null(receiving_yards, loaded_at) AS first_yards, arg_max_null(receiving_yards, loaded_at) AS last_yards,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM (SELECT DISTINCT * FROM wr_game_logs)
  GROUP BY player_id, season, season_type, week, game_date HAVING count(*) >= 2
