-- Top 10 running-back names by mean per-row rushing yards / games played (each rate as float32).
WITH rows AS (
  SELECT name,
    TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE) AS y,
    games_played AS g
  FROM rb_game_logs WHERE name IS NOT NULL AND rushing_yards IS NOT NULL
)
SELECT name, avg(CAST(CAST(y AS DOUBLE) / NULLIF(g, 0) AS FLOAT)) AS avg_per_game
FROM rows GROUP BY name
ORDER BY avg_per_game DESC NULLS LAST, name
LIMIT 10
