-- Distinct corrections per position group and UTC event day, late ones (ingested over a day later), players.
WITH d AS (SELECT DISTINCT * FROM stat_corrections)
SELECT position_group, CAST(to_timestamp(floor(epoch(event_time) / 86400) * 86400) AS DATE) AS day,
  count(*) AS corrections,
  count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 86400000000) AS late,
  count(DISTINCT player_id) AS players
FROM d GROUP BY 1, 2
