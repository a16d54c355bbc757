-- Profiles with tidy position and college text, age at debut (on September 1) and game-log row counts.
WITH logs AS (
  SELECT player_id FROM qb_game_logs UNION ALL SELECT player_id FROM rb_game_logs UNION ALL SELECT player_id FROM wr_game_logs
), c AS (SELECT player_id, count(*) AS n FROM logs GROUP BY player_id)
SELECT p.player_id, p.name, upper(trim(p.position)) AS position,
  lower(trim(regexp_replace(p.college, '\s+', ' ', 'g'))) AS college, p.debut_season,
  CAST(p.debut_season - year(p.birth_date)
    - CASE WHEN 9 < month(p.birth_date) OR (9 = month(p.birth_date) AND 1 < day(p.birth_date)) THEN 1 ELSE 0 END AS INTEGER) AS debut_age,
  coalesce(c.n, 0) AS log_rows
FROM players p LEFT JOIN c ON p.player_id = c.player_id
