-- The twenty players with the most anomaly rows, ranked.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY anomalies DESC, player_id) AS INTEGER) AS rank, *
FROM (
  SELECT player_id, COUNT(*) AS anomalies,
         COUNT(*) FILTER (WHERE severity = 'critical') AS critical,
         COUNT(*) FILTER (WHERE severity = 'high') AS high,
         COUNT(*) FILTER (WHERE severity = 'medium') AS medium,
         MIN(event_time) AS first_anomaly, MAX(event_time) AS last_anomaly
  FROM anomaly_events WHERE player_id IS NOT NULL GROUP BY player_id
)
ORDER BY anomalies DESC, player_id LIMIT 20
