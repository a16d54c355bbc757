-- Per RB id and season over played current rows: games, mean and sample deviation of rushing yards.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM rb_game_logs) WHERE r = 1 AND games_played = 1
), g AS (
  SELECT player_id, season,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS y
  FROM cur
)
SELECT player_id, season, count(*) AS games, avg(y) AS mean_yards, stddev_samp(y) AS consistency
FROM g GROUP BY player_id, season
