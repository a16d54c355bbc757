-- Home versus away mean passing yards per QB id and season (current rows with a name and yard cell).
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1 AND name IS NOT NULL AND passing_yards IS NOT NULL
), g AS (
  SELECT player_id, season, home_or_away AS v,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS y
  FROM cur
)
SELECT player_id, season,
  count(*) FILTER (WHERE v = 'Home') AS home_games, count(*) FILTER (WHERE v = 'Away') AS away_games,
  avg(y) FILTER (WHERE v = 'Home') AS avg_home_yards, avg(y) FILTER (WHERE v = 'Away') AS avg_away_yards
FROM g GROUP BY player_id, season
HAVING count(*) FILTER (WHERE v = 'Home') > 0 AND count(*) FILTER (WHERE v = 'Away') > 0
