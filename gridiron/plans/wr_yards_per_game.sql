-- Per cleaned receiver game row: receiving yards / games played.
WITH n AS (
  SELECT name,
    TRY_CAST(NULLIF(regexp_extract(receiving_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS a,
    games_played AS b
  FROM wr_game_logs WHERE name IS NOT NULL AND receiving_yards IS NOT NULL
)
SELECT name, CAST(a AS DOUBLE) / NULLIF(b, 0) AS yards_per_game FROM n
