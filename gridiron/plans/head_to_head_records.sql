-- Record and points of each team against each opponent over its quarterbacks' starts.
WITH p AS (
  SELECT upper(trim(s.team_code)) AS team_code, upper(trim(g.opponent)) AS opponent, outcome, regexp_extract(score, '^(\d+) to (\d+)( \(OT\))?$', ['a', 'b', 'ot']) AS pts
  FROM (FROM qb_game_logs QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) = 1) g
  LEFT JOIN team_spells s ON s.player_id = g.player_id AND s.start_date <= g.game_date AND (s.end_date IS NULL OR g.game_date <= s.end_date)
  QUALIFY row_number() OVER (PARTITION BY g.player_id, season, season_type, week, game_date ORDER BY s.start_date DESC NULLS LAST, s.spell_id DESC) = 1 AND games_started = 1
)
SELECT team_code, opponent, count(*) AS games, count(*) FILTER (outcome = 'W') AS wins, count(*) FILTER (outcome = 'L') AS losses,
  count(*) FILTER (outcome = 'T') AS ties, CAST(sum(TRY_CAST(pts.a AS BIGINT)) AS BIGINT) AS points_for, CAST(sum(TRY_CAST(pts.b AS BIGINT)) AS BIGINT) AS points_against
FROM p WHERE team_code <> opponent AND team_code IN (SELECT team_code FROM teams) AND opponent IN (SELECT team_code FROM teams)
GROUP BY team_code, opponent
