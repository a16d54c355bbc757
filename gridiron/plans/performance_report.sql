-- The report: each section's first rows in its job's order, as (section, position, rank, name, value, value2).
WITH qb AS (
  SELECT name, home_or_away,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passes_completed, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS cmp,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passes_attempted, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS att,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS py,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(td_passes, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS td,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(ints, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS it,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS ry,
    list_transform([passes_completed, passes_attempted, passing_yards, td_passes, ints],
      lambda x: TRY_CAST(NULLIF(regexp_extract(x, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS d
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
), rb AS (
  SELECT name, games_played AS g,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(rushing_attempts, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS att,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS ry,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(rushing_tds, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS td,
    list_transform([rushing_attempts, rushing_yards, rushing_tds],
      lambda x: TRY_CAST(NULLIF(regexp_extract(x, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS d
  FROM rb_game_logs WHERE name IS NOT NULL AND rushing_yards IS NOT NULL
), wr AS (
  SELECT name,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(receptions, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS rec,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(receiving_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS yds,
    TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(receiving_tds, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS td,
    list_transform([receptions, receiving_yards, yards_after_catch],
      lambda x: TRY_CAST(NULLIF(regexp_extract(x, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS d
  FROM wr_game_logs WHERE name IS NOT NULL AND receiving_yards IS NOT NULL
), qbn AS (
  SELECT name, avg(py) AS avg_yards, stddev_samp(py) AS sd,
    count(*) FILTER (WHERE home_or_away = 'Home') AS hg, count(*) FILTER (WHERE home_or_away = 'Away') AS ag,
    avg(py) FILTER (WHERE home_or_away = 'Home') AS ah, avg(py) FILTER (WHERE home_or_away = 'Away') AS aa,
    sum(td) AS td, sum(py) AS py, sum(ry) AS ry
  FROM qb GROUP BY name
), rbn AS (
  SELECT name, sum(ry) AS ry, stddev_samp(ry) AS sd, sum(td) AS td,
    avg(CAST(d[2] / NULLIF(g, 0) AS FLOAT)) AS apg
  FROM rb GROUP BY name
), wrn AS (SELECT name, sum(rec) AS rec, sum(yds) AS yds, sum(td) AS td FROM wr GROUP BY name),
rows AS (
  SELECT 'player_average_yards' AS section, 'QB' AS position, name, avg_yards AS value, NULL AS value2, 'd' AS o, 10 AS k FROM qbn
  UNION ALL SELECT 'qb_passer_rating', 'QB', name,
    ((d[1] * 100 / NULLIF(d[2], 0) - 30) / 20 + (d[3] / NULLIF(d[2], 0) - 3) / 4
     + (d[4] * 100 / NULLIF(d[2], 0)) / 5 + 2.375 - 25 * (d[5] * 100 / NULLIF(d[2], 0))) * 100 / 6,
    NULL, 'd', 10 FROM qb
  UNION ALL SELECT 'player_consistency', 'QB', name, sd, NULL, 'a', 10 FROM qbn
  UNION ALL SELECT 'home_away_split', 'QB', name, ah, aa, 'n', 20 FROM qbn WHERE hg > 0 AND ag > 0
  UNION ALL SELECT 'top_players_by_total', 'RB', name, ry, NULL, 'd', 5 FROM rbn
  UNION ALL SELECT 'rb_yards_per_carry', 'RB', name, d[2] / NULLIF(d[1], 0), NULL, 'd', 10 FROM rb
  UNION ALL SELECT 'rb_td_rate', 'RB', name, d[3] * 100 / NULLIF(d[1], 0), NULL, 'd', 10 FROM rb
  UNION ALL SELECT 'player_consistency', 'RB', name, sd, NULL, 'a', 10 FROM rbn
  UNION ALL SELECT 'wr_yards_per_reception', 'WR', name, d[2] / NULLIF(d[1], 0), NULL, 'd', 10 FROM wr
  UNION ALL SELECT 'position_leaderboards:td_passes', 'QB', name, td, NULL, 'd', 10 FROM qbn
  UNION ALL SELECT 'position_leaderboards:passing_yards', 'QB', name, py, NULL, 'd', 10 FROM qbn
  UNION ALL SELECT 'position_leaderboards:rushing_yards', 'QB', name, ry, NULL, 'd', 10 FROM qbn
  UNION ALL SELECT 'position_leaderboards:receptions', 'WR', name, rec, NULL, 'd', 10 FROM wrn
  UNION ALL SELECT 'position_leaderboards:receiving_yards', 'WR', name, yds, NULL, 'd', 10 FROM wrn
  UNION ALL SELECT 'position_leaderboards:receiving_tds', 'WR', name, td, NULL, 'd', 10 FROM wrn
  UNION ALL SELECT 'position_leaderboards:rushing_tds', 'RB', name, td, NULL, 'd', 10 FROM rbn
  UNION ALL SELECT 'rb_top_yards_per_game', 'RB', name, apg, NULL, 'd', 10 FROM rbn
  UNION ALL SELECT 'wr_yac_percentage', 'WR', name, d[3] * 100 / NULLIF(d[2], 0), NULL, 'd', 10 FROM wr
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY section, position
    ORDER BY CASE o WHEN 'd' THEN value IS NULL WHEN 'a' THEN value IS NOT NULL ELSE false END,
             CASE o WHEN 'd' THEN -value WHEN 'a' THEN value END NULLS LAST, name) AS rank
  FROM rows
)
SELECT section, position, CAST(rank AS INTEGER) AS rank, name, CAST(value AS DOUBLE) AS value, CAST(value2 AS DOUBLE) AS value2
FROM ranked WHERE rank <= k
