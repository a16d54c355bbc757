-- Per corrected cell, the valid correction with the latest event time (ties: larger id).
WITH c AS (
  SELECT *, replace(lower(trim(stat_name)), ' ', '_') AS stat FROM stat_corrections WHERE week IS NOT NULL
), allowed AS (
  SELECT * FROM (VALUES
    ('QB', 'passes_completed'), ('QB', 'passes_attempted'), ('QB', 'completion_percentage'), ('QB', 'passing_yards'),
    ('QB', 'passing_yards_per_attempt'), ('QB', 'td_passes'), ('QB', 'ints'), ('QB', 'sacks'), ('QB', 'sacked_yards_lost'),
    ('QB', 'passer_rating'), ('QB', 'rushing_attempts'), ('QB', 'rushing_yards'), ('QB', 'yards_per_carry'),
    ('QB', 'rushing_tds'), ('QB', 'fumbles'), ('QB', 'fumbles_lost'),
    ('RB', 'rushing_attempts'), ('RB', 'rushing_yards'), ('RB', 'yards_per_carry'), ('RB', 'longest_run'),
    ('RB', 'rushing_tds'), ('RB', 'receptions'), ('RB', 'receiving_yards'), ('RB', 'yards_per_reception'),
    ('RB', 'receiving_tds'), ('RB', 'fumbles'), ('RB', 'fumbles_lost'),
    ('WR', 'receptions'), ('WR', 'receiving_yards'), ('WR', 'yards_per_reception'), ('WR', 'longest_reception'),
    ('WR', 'receiving_tds'), ('WR', 'yards_after_catch'), ('WR', 'rushing_attempts'), ('WR', 'rushing_yards'),
    ('WR', 'rushing_tds'), ('WR', 'fumbles'), ('WR', 'fumbles_lost')) a(grp, stat)
), v AS (
  SELECT c.* FROM c JOIN allowed ON c.position_group = allowed.grp AND c.stat = allowed.stat
), w AS (
  SELECT *, row_number() OVER (PARTITION BY position_group, player_id, season, season_type, week, stat
                               ORDER BY event_time DESC, correction_id DESC) AS k
  FROM v
)
SELECT position_group, player_id, season, season_type, week, stat AS stat_name, new_value, correction_id, event_time
FROM w WHERE k = 1
