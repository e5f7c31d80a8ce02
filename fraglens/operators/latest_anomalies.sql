-- The twenty newest anomaly rows.
SELECT event_id, event_time, player_id, anomaly_type, severity, anomaly_reason
FROM anomaly_events
ORDER BY event_time DESC NULLS LAST, event_id ASC NULLS LAST
LIMIT 20
