-- Per stored feature day: rows and latest write, raw rows of the day, latest receipt, rows received after the write.
WITH f AS (
  SELECT feature_date, COUNT(*) AS feature_rows, MAX(last_updated) AS last_updated
  FROM player_features_daily GROUP BY feature_date
), r AS (
  SELECT f.feature_date, COUNT(*) AS raw_events, MAX(e.event_received) AS last_received,
         COUNT(*) FILTER (WHERE e.event_received > f.last_updated) AS late_events
  FROM raw_events e JOIN f ON CAST(timezone('UTC', e.event_time) AS DATE) = f.feature_date
  WHERE e.player_id IS NOT NULL
  GROUP BY f.feature_date
)
SELECT f.feature_date, f.feature_rows, f.last_updated, COALESCE(r.raw_events, 0) AS raw_events, r.last_received,
       COALESCE(r.late_events, 0) AS late_events,
       (epoch_us(r.last_received) - epoch_us(f.last_updated)) / 1e6 AS lag_seconds
FROM f LEFT JOIN r ON f.feature_date = r.feature_date
