-- Per UTC day and player: anomaly rows, sorted distinct types and their number.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS feature_date, player_id, COUNT(*) AS total_anomalies,
       list_sort(list_distinct(list(anomaly_type))) AS anomaly_types, COUNT(DISTINCT anomaly_type) AS distinct_anomaly_types
FROM anomaly_events
WHERE player_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
