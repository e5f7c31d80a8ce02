-- Row count, distinct players and matches, first and last UTC event dates of the raw table.
SELECT COUNT(*) AS total_events,
       COUNT(DISTINCT player_id) AS unique_players,
       COUNT(DISTINCT match_id) AS unique_matches,
       CAST(timezone('UTC', MIN(event_time)) AS DATE) AS earliest_event,
       CAST(timezone('UTC', MAX(event_time)) AS DATE) AS latest_event
FROM raw_events
