-- Names used by two or more player ids across the three tables, with the dominant id's share of rows.
WITH r AS (
  SELECT name, player_id FROM qb_game_logs UNION ALL SELECT name, player_id FROM rb_game_logs
  UNION ALL SELECT name, player_id FROM wr_game_logs
), p AS (SELECT name, player_id, count(*) AS c FROM r WHERE name IS NOT NULL GROUP BY name, player_id)
SELECT name, count(*) AS players, sum(c)::BIGINT AS rows, max(c) / sum(c) AS top_share
FROM p GROUP BY name HAVING count(*) >= 2
