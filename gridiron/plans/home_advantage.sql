-- Mean over names of the home mean less the away mean, per position, with its standard error.
WITH g AS (
  SELECT 'qb_game_logs' AS table_name, name, home_or_away AS side, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS y
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
  UNION ALL SELECT 'rb_game_logs' AS table_name, name, home_or_away AS side, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS y
  FROM rb_game_logs WHERE name IS NOT NULL AND rushing_yards IS NOT NULL
  UNION ALL SELECT 'wr_game_logs' AS table_name, name, home_or_away AS side, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(receiving_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS y
  FROM wr_game_logs WHERE name IS NOT NULL AND receiving_yards IS NOT NULL
), n AS (
  SELECT table_name, name, avg(y) FILTER (side = 'Home') - avg(y) FILTER (side = 'Away') AS d
  FROM g GROUP BY ALL HAVING count(*) FILTER (side = 'Home') > 0 AND count(*) FILTER (side = 'Away') > 0
)
SELECT table_name, count(*) AS names, count(d) AS compared, avg(d) AS mean_difference, stddev_samp(d) / sqrt(count(d)) AS standard_error
FROM n GROUP BY table_name
