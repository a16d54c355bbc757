-- Each current QB row's score text parsed into points for and against, overtime, and agreement with the outcome.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) AS r
    FROM qb_game_logs) WHERE r = 1
), p AS (
  SELECT player_id, season, season_type, week, game_date, outcome,
    regexp_full_match(score, '(\d+) to (\d+)( \(OT\))?') AS ok, score
  FROM cur
), v AS (
  SELECT *,
    CASE WHEN ok THEN TRY_CAST(regexp_extract(score, '^(\d+) to (\d+)', 1) AS INTEGER) END AS pf,
    CASE WHEN ok THEN TRY_CAST(regexp_extract(score, '^(\d+) to (\d+)', 2) AS INTEGER) END AS pa,
    CASE WHEN ok THEN score LIKE '% (OT)' END AS ot
  FROM p
)
SELECT player_id, season, season_type, week, game_date, pf AS points_for, pa AS points_against, ot AS overtime,
  CASE WHEN pf IS NULL OR pa IS NULL THEN NULL
       WHEN outcome = 'W' THEN pf > pa WHEN outcome = 'L' THEN pf < pa WHEN outcome = 'T' THEN pf = pa END AS agrees
FROM v
