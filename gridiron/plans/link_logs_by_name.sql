-- Profiles that each name of each season could mean, and how often the sole candidate is the row's own player.
WITH g AS (
  SELECT 'qb_game_logs' AS table_name, season, name, player_id FROM qb_game_logs
  UNION ALL SELECT 'rb_game_logs', season, name, player_id FROM rb_game_logs
  UNION ALL SELECT 'wr_game_logs', season, name, player_id FROM wr_game_logs
), l AS (
  SELECT table_name, season, lower(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g'))) AS name, player_id FROM g WHERE name IS NOT NULL
), p AS (SELECT lower(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g'))) AS name, debut_season, player_id FROM players),
k AS (SELECT DISTINCT season, name FROM l),
c AS (
  SELECT k.season, k.name, count(p.player_id) AS candidates, CASE WHEN count(p.player_id) = 1 THEN min(p.player_id) END AS found
  FROM k LEFT JOIN p ON p.name = k.name AND p.debut_season <= k.season GROUP BY k.season, k.name
)
SELECT table_name, season, name, count(*) AS rows, any_value(candidates) AS candidates, any_value(found) AS player_id,
  count(*) FILTER (l.player_id = found) AS right_rows
FROM l JOIN c USING (season, name) GROUP BY table_name, season, name
