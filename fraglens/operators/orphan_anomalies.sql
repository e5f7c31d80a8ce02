-- Anomaly rows without a raw event of the same player on the same UTC day.
SELECT a.event_id, a.event_time, a.player_id, a.anomaly_type, a.severity,
       CAST(timezone('UTC', a.event_time) AS DATE) AS event_date
FROM anomaly_events a
WHERE NOT EXISTS (
  SELECT 1 FROM raw_events r
  WHERE r.player_id = a.player_id
    AND CAST(timezone('UTC', r.event_time) AS DATE) = CAST(timezone('UTC', a.event_time) AS DATE)
)
