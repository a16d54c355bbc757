-- Per opposing team code and season: played QB games (current rows) and passing yards allowed.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1 AND games_played = 1
), g AS (
  SELECT upper(trim(opponent)) AS code, season,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS py,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS td
  FROM cur
), a AS (
  SELECT t.team_code, t.team_name, t.conference, g.season, count(*) AS qb_games,
    CAST(sum(py) AS BIGINT) AS passing_yards, CAST(sum(td) AS BIGINT) AS td_passes
  FROM g JOIN teams t ON g.code = t.team_code
  GROUP BY t.team_code, t.team_name, t.conference, g.season
)
SELECT *, CAST(passing_yards AS DOUBLE) / qb_games AS yards_per_qb_game FROM a
