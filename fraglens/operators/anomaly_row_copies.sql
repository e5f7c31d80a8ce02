-- Distinct anomaly rows with how many times each was written.
SELECT event_id, event_time, player_id, session_id, match_id, anomaly_type, anomaly_reason, severity,
       original_accuracy, original_reaction_time_ms, original_movement_speed, original_headshot_ratio,
       original_view_angle_change, event_date, COUNT(*) AS copies
FROM anomaly_events
GROUP BY ALL
