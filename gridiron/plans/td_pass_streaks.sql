-- Each QB id's longest run of consecutive played games (current rows) with at least one TD pass.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1 AND games_played = 1 AND game_date IS NOT NULL
), g AS (
  SELECT player_id, game_date,
    coalesce(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) >= 1, false) AS hit,
    row_number() OVER (PARTITION BY player_id ORDER BY game_date, season_type, week) AS pos
  FROM cur
), runs AS (
  SELECT player_id, hit, pos, game_date,
    pos - row_number() OVER (PARTITION BY player_id, hit ORDER BY pos) AS grp
  FROM g
), streaks AS (
  SELECT player_id, count(*) AS len, min(pos) AS first_pos,
    arg_min(game_date, pos) AS s, arg_max(game_date, pos) AS e
  FROM runs WHERE hit GROUP BY player_id, grp
), best AS (
  SELECT player_id, len, s, e,
    row_number() OVER (PARTITION BY player_id ORDER BY len DESC, first_pos) AS k
  FROM streaks
), games AS (SELECT player_id, count(*) AS games FROM g GROUP BY player_id)
SELECT games.player_id, games.games, CAST(coalesce(best.len, 0) AS INTEGER) AS longest_streak,
  best.s AS streak_start, best.e AS streak_end
FROM games LEFT JOIN best ON games.player_id = best.player_id AND best.k = 1
