-- Cleaned QB games whose passing yards lie beyond 1.5 IQR from the quartiles.
WITH v AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(passing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS y
  FROM qb_game_logs WHERE name IS NOT NULL AND passing_yards IS NOT NULL
), q AS (SELECT quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM v)
SELECT player_id, name, season, season_type, week, game_date, y AS passing_yards, CASE WHEN y < q1 THEN 'low' ELSE 'high' END AS side
FROM v, q WHERE y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1)
