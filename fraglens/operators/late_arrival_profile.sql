-- Late-arrival counts and the worst delay per UTC event day.
WITH b AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, epoch_us(event_received) - epoch_us(event_time) AS d
  FROM raw_events WHERE event_time IS NOT NULL
)
SELECT day, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE d > 300000000) AS late_5m,
       COUNT(*) FILTER (WHERE d > 3600000000) AS late_1h,
       COUNT(*) FILTER (WHERE d > 86400000000) AS late_1d,
       COUNT(*) FILTER (WHERE d < 0) AS early,
       MAX(d) / 1e6 AS max_delay_seconds
FROM b GROUP BY day
