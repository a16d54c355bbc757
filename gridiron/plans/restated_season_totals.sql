-- Season totals as known on April 1 after the season and as known now, where they differ.
WITH g AS (
  SELECT 'qb_game_logs' AS table_name, 'QB' AS grp, 'passing_yards' AS stat, player_id, season, season_type, week, game_date, loaded_at, passing_yards AS cell FROM qb_game_logs
  UNION ALL SELECT 'rb_game_logs', 'RB', 'rushing_yards', player_id, season, season_type, week, game_date, loaded_at, rushing_yards FROM rb_game_logs
  UNION ALL SELECT 'wr_game_logs', 'WR', 'receiving_yards', player_id, season, season_type, week, game_date, loaded_at, receiving_yards FROM wr_game_logs
), states AS (SELECT unnest(['then', 'now']) AS state
), cur AS (
  SELECT * FROM g, states WHERE state = 'now' OR loaded_at < make_timestamptz(season + 1, 4, 1, 0, 0, 0, 'UTC')
  QUALIFY row_number() OVER (PARTITION BY state, table_name, player_id, season, season_type, week, game_date ORDER BY loaded_at DESC) = 1
), fix AS (
  SELECT *, replace(lower(trim(stat_name)), ' ', '_') AS fixed FROM stat_corrections, states
  WHERE week IS NOT NULL AND (state = 'now' OR ingest_time < make_timestamptz(season + 1, 4, 1, 0, 0, 0, 'UTC'))
  QUALIFY row_number() OVER (PARTITION BY state, position_group, player_id, season, season_type, week, fixed ORDER BY event_time DESC, correction_id DESC) = 1
), cells AS (
  SELECT cur.table_name, cur.player_id, cur.season, cur.state,
    CASE WHEN fix.correction_id IS NOT NULL THEN fix.new_value ELSE cur.cell END AS cell
  FROM cur LEFT JOIN fix ON fix.state = cur.state AND fix.position_group = cur.grp AND fix.fixed = cur.stat
    AND fix.player_id = cur.player_id AND fix.season = cur.season AND fix.season_type = cur.season_type AND fix.week = cur.week
), n AS (
  SELECT *, CAST(trunc(TRY_CAST(NULLIF(regexp_extract(cell, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS BIGINT) AS y FROM cells
), t AS (
  SELECT table_name, player_id, season,
    count(*) FILTER (WHERE state = 'then') AS games_then, count(*) FILTER (WHERE state = 'now') AS games_now,
    CAST(sum(y) FILTER (WHERE state = 'then') AS BIGINT) AS yards_then, CAST(sum(y) FILTER (WHERE state = 'now') AS BIGINT) AS yards_now
  FROM n GROUP BY ALL
)
SELECT * FROM t WHERE games_then <> games_now OR yards_then IS DISTINCT FROM yards_now
