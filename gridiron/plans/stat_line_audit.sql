-- Per table and check: rows whose numbers allow the check, and rows that fail it.
WITH cells AS (
  SELECT 'qb_game_logs' AS table_name, passes_completed, passes_attempted, completion_percentage, passing_yards, passing_yards_per_attempt, td_passes,
    rushing_attempts, rushing_yards, yards_per_carry, rushing_tds, NULL AS receptions, NULL AS receiving_yards, NULL AS yards_per_reception, NULL AS receiving_tds, fumbles, fumbles_lost
  FROM qb_game_logs
  UNION ALL
  SELECT 'rb_game_logs', NULL, NULL, NULL, NULL, NULL, NULL,
    rushing_attempts, rushing_yards, yards_per_carry, rushing_tds, receptions, receiving_yards, yards_per_reception, receiving_tds, fumbles, fumbles_lost
  FROM rb_game_logs
  UNION ALL
  SELECT 'wr_game_logs', NULL, NULL, NULL, NULL, NULL, NULL,
    rushing_attempts, NULL, NULL, rushing_tds, receptions, receiving_yards, yards_per_reception, receiving_tds, fumbles, fumbles_lost
  FROM wr_game_logs
), n AS (
  SELECT table_name, TRY_CAST(NULLIF(regexp_extract(COLUMNS(* EXCLUDE table_name), '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) FROM cells
), checks AS (
  SELECT table_name, unnest([
    {'c': 'passes_completed', 'ok': passes_completed <= passes_attempted},
    {'c': 'td_passes', 'ok': td_passes <= passes_completed},
    {'c': 'rushing_tds', 'ok': rushing_tds <= rushing_attempts},
    {'c': 'receiving_tds', 'ok': receiving_tds <= receptions},
    {'c': 'fumbles_lost', 'ok': fumbles_lost <= fumbles},
    {'c': 'completion_percentage', 'ok': CASE WHEN passes_attempted > 0 THEN abs(completion_percentage - 100 * passes_completed / passes_attempted) <= 0.051 END},
    {'c': 'passing_yards_per_attempt', 'ok': CASE WHEN passes_attempted > 0 THEN abs(passing_yards_per_attempt - passing_yards / passes_attempted) <= 0.051 END},
    {'c': 'yards_per_carry', 'ok': CASE WHEN rushing_attempts > 0 THEN abs(yards_per_carry - rushing_yards / rushing_attempts) <= 0.051 END},
    {'c': 'yards_per_reception', 'ok': CASE WHEN receptions > 0 THEN abs(yards_per_reception - receiving_yards / receptions) <= 0.051 END}
  ]) AS x FROM n
)
SELECT table_name, x.c AS column_name, count(x.ok) AS checked, count(*) FILTER (WHERE NOT x.ok) AS failed
FROM checks
WHERE (table_name = 'qb_game_logs' AND x.c NOT IN ('receiving_tds', 'yards_per_reception'))
  OR (table_name = 'rb_game_logs' AND x.c NOT IN ('passes_completed', 'td_passes', 'completion_percentage', 'passing_yards_per_attempt'))
  OR (table_name = 'wr_game_logs' AND x.c IN ('rushing_tds', 'receiving_tds', 'fumbles_lost', 'yards_per_reception'))
GROUP BY ALL
