-- Per table and text stat column: cells that are numbers, the placeholder '--', NULL, or junk.
WITH cells AS (
  SELECT 'qb_game_logs' AS table_name, u.column_name, u.v FROM qb_game_logs
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (passes_completed, passes_attempted, completion_percentage, passing_yards,
      passing_yards_per_attempt, td_passes, ints, sacks, sacked_yards_lost, passer_rating, rushing_attempts, rushing_yards,
      yards_per_carry, rushing_tds, fumbles, fumbles_lost)) u
  UNION ALL
  SELECT 'rb_game_logs', u.column_name, u.v FROM rb_game_logs
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (rushing_attempts, rushing_yards, yards_per_carry, longest_run, rushing_tds,
      receptions, receiving_yards, yards_per_reception, receiving_tds, fumbles, fumbles_lost)) u
  UNION ALL
  SELECT 'wr_game_logs', u.column_name, u.v FROM wr_game_logs
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (receptions, receiving_yards, yards_per_reception, longest_reception,
      receiving_tds, yards_after_catch, rushing_attempts, rushing_yards, rushing_tds, fumbles, fumbles_lost)) u
)
SELECT table_name, column_name, count(*) AS rows,
  count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')) AS numeric,
  count(*) FILTER (WHERE v = '--') AS placeholder,
  count(*) FILTER (WHERE v IS NULL) AS nulls,
  count(*) FILTER (WHERE v IS NOT NULL AND v <> '--' AND NOT regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')) AS junk
FROM cells GROUP BY table_name, column_name
