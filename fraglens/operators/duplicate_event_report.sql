-- Events delivered more than once: copies, first and last receipt, spread in seconds.
SELECT event_id, COUNT(*) AS copies, MIN(event_received) AS first_received, MAX(event_received) AS last_received,
       (epoch_us(MAX(event_received)) - epoch_us(MIN(event_received))) / 1e6 AS spread_seconds
FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(*) >= 2
