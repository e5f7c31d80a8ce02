-- Verdicts of the newest case that each flag was attached to, per rule and severity.
WITH flags AS (
  SELECT DISTINCT split_part(anomaly_reason, '=', 1) AS rule, severity, event_id
  FROM anomaly_events WHERE event_id IS NOT NULL
), reviews AS (
  SELECT l.event_id, v.verdict,
         ROW_NUMBER() OVER (PARTITION BY l.event_id ORDER BY v.reviewed_at DESC, v.case_id DESC) AS place
  FROM case_flags l JOIN review_verdicts v ON v.case_id = l.case_id
)
SELECT rule, severity, COUNT(*) AS flags,
       COUNT(*) FILTER (verdict = 'banned') AS banned,
       COUNT(*) FILTER (verdict = 'cleared') AS cleared,
       COUNT(*) FILTER (verdict = 'inconclusive') AS inconclusive,
       COUNT(*) FILTER (verdict IS NULL) AS unreviewed,
       COUNT(*) FILTER (verdict = 'banned') / NULLIF(COUNT(*) FILTER (verdict IN ('banned', 'cleared')), 0)::DOUBLE AS precision
FROM flags LEFT JOIN reviews ON reviews.event_id = flags.event_id AND place = 1
GROUP BY rule, severity
