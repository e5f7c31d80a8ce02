-- Players flagged on at least three UTC days.
SELECT player_id, COUNT(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS flagged_days, COUNT(*) AS anomalies,
       CAST(timezone('UTC', MIN(event_time)) AS DATE) AS first_day, CAST(timezone('UTC', MAX(event_time)) AS DATE) AS last_day,
       CASE MIN(CASE severity WHEN 'critical' THEN 0 WHEN 'high' THEN 1 WHEN 'medium' THEN 2 END)
            WHEN 0 THEN 'critical' WHEN 1 THEN 'high' WHEN 2 THEN 'medium' END AS worst_severity
FROM anomaly_events WHERE player_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY player_id HAVING COUNT(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) >= 3
