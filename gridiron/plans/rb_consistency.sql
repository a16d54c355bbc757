-- Every RB name's sample standard deviation of rushing yards over cleaned rows.
SELECT name,
  stddev_samp(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(rushing_yards, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)) AS INTEGER)) AS consistency
FROM rb_game_logs WHERE name IS NOT NULL AND rushing_yards IS NOT NULL
GROUP BY name
