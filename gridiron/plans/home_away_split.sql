-- Literal form: mean passing yards of each name at home and away, inner-joined on name.
WITH c AS (
  SELECT name, home_or_away,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS y
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
), home AS (
  SELECT name, avg(y) AS avg_home_yards FROM c WHERE home_or_away = 'Home' GROUP BY name
), away AS (
  SELECT name, avg(y) AS avg_away_yards FROM c WHERE home_or_away = 'Away' GROUP BY name
)
SELECT home.name, avg_home_yards, avg_away_yards FROM home JOIN away ON home.name = away.name
