-- One row per (player, client session).
SELECT player_id, session_id, MIN(event_time) AS start_time, MAX(event_time) AS end_time,
       (epoch_us(MAX(event_time)) - epoch_us(MIN(event_time))) / 1e6 AS duration_seconds,
       COUNT(*) AS events, COUNT(DISTINCT event_id) AS distinct_events,
       COALESCE(SUM(kills), 0) AS kills, COALESCE(SUM(deaths), 0) AS deaths,
       MAX(movement_speed) AS max_movement_speed,
       COUNT(*) FILTER (WHERE accuracy > 0.85 OR reaction_time_ms < 100 OR movement_speed > 15
                        OR headshot_ratio > 0.6 OR view_angle_change > 90) AS flagged_events
FROM raw_events
WHERE player_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY player_id, session_id
