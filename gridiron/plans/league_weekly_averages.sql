-- League-wide QB averages per season and regular-season week over played current rows.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1 AND season_type = 'Regular Season' AND games_played = 1 AND week IS NOT NULL
), g AS (
  SELECT season, week,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS py,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS td,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passes_attempted, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS att
  FROM cur
)
SELECT season, week, count(*) AS games, avg(py) AS mean_passing_yards, avg(td) AS mean_td_passes,
  CAST(sum(py) FILTER (WHERE py IS NOT NULL AND att IS NOT NULL) AS DOUBLE)
    / NULLIF(sum(att) FILTER (WHERE py IS NOT NULL AND att IS NOT NULL), 0) AS yards_per_attempt
FROM g GROUP BY season, week
