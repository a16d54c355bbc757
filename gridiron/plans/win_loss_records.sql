-- Won-lost-tied record per QB id over started games (current rows).
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1 AND games_started = 1
), c AS (
  SELECT player_id, count(*) AS starts,
    count(*) FILTER (WHERE outcome = 'W') AS wins,
    count(*) FILTER (WHERE outcome = 'L') AS losses,
    count(*) FILTER (WHERE outcome = 'T') AS ties
  FROM cur GROUP BY player_id
)
SELECT player_id, starts, wins, losses, ties, starts - wins - losses - ties AS unknown,
  (wins + ties / 2.0) / NULLIF(wins + losses + ties, 0) AS win_pct
FROM c
