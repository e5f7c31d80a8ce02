-- Anomaly rows, distinct players and distinct events per UTC day, type and severity.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, anomaly_type, severity,
       COUNT(*) AS anomalies, COUNT(DISTINCT player_id) AS players, COUNT(DISTINCT event_id) AS events
FROM anomaly_events
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
