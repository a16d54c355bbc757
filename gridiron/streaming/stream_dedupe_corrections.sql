-- Each correction once: redeliveries repeat the first delivery exactly.
SELECT DISTINCT correction_id, player_id, position_group, season, season_type, week, stat_name, new_value,
  source, reason, event_time, ingest_time
FROM stat_corrections
