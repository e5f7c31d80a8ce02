-- Players with flags after their last review, ranked by their highest daily risk.
WITH last AS (
  SELECT * FROM review_verdicts QUALIFY ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY reviewed_at DESC, case_id DESC) = 1
), flags AS (
  SELECT DISTINCT * FROM anomaly_events WHERE player_id IS NOT NULL AND event_time IS NOT NULL
), waiting AS (
  SELECT f.player_id, COUNT(*) AS open_flags, MIN(f.event_time) AS first_flag, MAX(f.event_time) AS last_flag,
         CASE MIN(CASE f.severity WHEN 'critical' THEN 0 WHEN 'high' THEN 1 WHEN 'medium' THEN 2 END)
              WHEN 0 THEN 'critical' WHEN 1 THEN 'high' WHEN 2 THEN 'medium' END AS worst_severity,
         ANY_VALUE(l.verdict) AS last_verdict, ANY_VALUE(l.reviewed_at) AS last_reviewed_at
  FROM flags f LEFT JOIN last l USING (player_id)
  WHERE l.reviewed_at IS NULL OR f.event_time > l.reviewed_at GROUP BY f.player_id
), risk AS (SELECT player_id, MAX(risk_score) AS max_risk FROM player_features_daily GROUP BY player_id)
SELECT player_id, ROW_NUMBER() OVER (ORDER BY max_risk DESC NULLS LAST, player_id) AS place, open_flags, first_flag, last_flag,
       worst_severity, last_verdict, last_reviewed_at, max_risk
FROM waiting LEFT JOIN risk USING (player_id)
