-- Count, mean, sample deviation, min and max of every integer and text column of the cleaned receiver table.
WITH w AS (
  SELECT * REPLACE (
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(receiving_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS receiving_yards)
  FROM wr_game_logs WHERE name IS NOT NULL AND receiving_yards IS NOT NULL
), ints AS (
  SELECT u.column_name, u.v FROM (SELECT CAST(player_id AS BIGINT) AS player_id, CAST(season AS BIGINT) AS season,
      CAST(week AS BIGINT) AS week, CAST(games_played AS BIGINT) AS games_played,
      CAST(games_started AS BIGINT) AS games_started, CAST(receiving_yards AS BIGINT) AS receiving_yards FROM w)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (player_id, season, week, games_played, games_started, receiving_yards)) u
), texts AS (
  SELECT u.column_name, u.v FROM w
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (name, position, season_type, home_or_away, opponent, outcome, score,
      receptions, yards_per_reception, longest_reception, receiving_tds, yards_after_catch, rushing_attempts,
      rushing_yards, rushing_tds, fumbles, fumbles_lost)) u
)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, CAST(min(v) AS VARCHAR) AS min,
  CAST(max(v) AS VARCHAR) AS max
FROM ints GROUP BY column_name
UNION ALL
SELECT column_name, count(v),
  avg(TRY_CAST(NULLIF(regexp_extract(v, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)),
  stddev_samp(TRY_CAST(NULLIF(regexp_extract(v, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)),
  min(v), max(v)
FROM texts GROUP BY column_name
