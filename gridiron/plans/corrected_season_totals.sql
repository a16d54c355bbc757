-- QB season totals over current rows after replacing each corrected cell with its latest valid correction.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1
), fixes AS (
  SELECT *, replace(lower(trim(stat_name)), ' ', '_') AS stat FROM stat_corrections
  WHERE position_group = 'QB' AND week IS NOT NULL
), valid AS (
  SELECT * FROM fixes WHERE stat IN ('passes_completed', 'passes_attempted', 'completion_percentage', 'passing_yards',
    'passing_yards_per_attempt', 'td_passes', 'ints', 'sacks', 'sacked_yards_lost', 'passer_rating', 'rushing_attempts',
    'rushing_yards', 'yards_per_carry', 'rushing_tds', 'fumbles', 'fumbles_lost')
), win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, stat ORDER BY event_time DESC, correction_id DESC) AS k
    FROM valid) WHERE k = 1
), games AS (
  SELECT player_id, season, season_type, week,
    max(new_value) FILTER (WHERE stat = 'passing_yards') AS py, bool_or(stat = 'passing_yards') AS has_py,
    max(new_value) FILTER (WHERE stat = 'td_passes') AS td, bool_or(stat = 'td_passes') AS has_td,
    max(new_value) FILTER (WHERE stat = 'ints') AS it, bool_or(stat = 'ints') AS has_it
  FROM win GROUP BY player_id, season, season_type, week
), j AS (
  SELECT cur.player_id, cur.season, cur.season_type, g.player_id IS NOT NULL AS corrected,
    CASE WHEN g.has_py THEN g.py ELSE cur.passing_yards END AS py,
    CASE WHEN g.has_td THEN g.td ELSE cur.td_passes END AS td,
    CASE WHEN g.has_it THEN g.it ELSE cur.ints END AS it
  FROM cur LEFT JOIN games g ON cur.player_id = g.player_id AND cur.season = g.season
    AND cur.season_type = g.season_type AND cur.week = g.week
)
SELECT player_id, season, season_type,
  CAST(sum(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(py, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS BIGINT) AS passing_yards,
  CAST(sum(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(td, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS BIGINT) AS td_passes,
  CAST(sum(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(it, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS BIGINT) AS ints,
  count(*) FILTER (WHERE corrected) AS corrected_rows
FROM j GROUP BY player_id, season, season_type
