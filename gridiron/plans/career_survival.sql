-- Share of careers that go on after each number of seasons; careers in the newest season are still open.
WITH g AS (
  SELECT 'qb_game_logs' AS table_name, player_id, season FROM qb_game_logs WHERE games_played = 1
  UNION ALL SELECT 'rb_game_logs', player_id, season FROM rb_game_logs WHERE games_played = 1
  UNION ALL SELECT 'wr_game_logs', player_id, season FROM wr_game_logs WHERE games_played = 1
), newest AS (SELECT table_name, max(season) AS season FROM g GROUP BY table_name
), c AS (
  SELECT g.table_name, player_id, max(g.season) - min(g.season) + 1 AS seasons, max(g.season) < any_value(n.season) AS over
  FROM g JOIN newest n ON g.table_name = n.table_name GROUP BY g.table_name, player_id
), l AS (
  SELECT k.table_name, k.seasons,
    (SELECT count(*) FROM c WHERE c.table_name = k.table_name AND c.seasons >= k.seasons) AS at_risk,
    (SELECT count(*) FROM c WHERE c.table_name = k.table_name AND c.seasons = k.seasons AND c.over) AS ended
  FROM (SELECT DISTINCT table_name, seasons FROM c) k
)
SELECT table_name, seasons, at_risk, ended,
  (SELECT product(1 - b.ended / b.at_risk) FROM l b WHERE b.table_name = l.table_name AND b.seasons <= l.seasons) AS survival
FROM l
