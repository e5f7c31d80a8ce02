-- Stored player-days with raw rows received after the features were last written.
WITH f AS (
  SELECT feature_date, player_id, MAX(last_updated) AS last_updated
  FROM player_features_daily GROUP BY 1, 2
)
SELECT f.feature_date, f.player_id, COUNT(*) AS late_events, MIN(r.event_received) AS first_late_received,
       f.last_updated
FROM f JOIN raw_events r
  ON r.player_id = f.player_id AND CAST(timezone('UTC', r.event_time) AS DATE) = f.feature_date
WHERE r.event_received > f.last_updated
GROUP BY f.feature_date, f.player_id, f.last_updated
