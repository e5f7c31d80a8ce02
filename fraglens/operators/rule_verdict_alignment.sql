-- Flagged players and anomaly rows per anomaly type and standing review verdict.
WITH v AS (
  SELECT player_id, arg_max(verdict, (reviewed_at, case_id)) AS verdict FROM review_verdicts GROUP BY player_id
), f AS (
  SELECT anomaly_type, player_id, COUNT(*) AS anomalies FROM anomaly_events WHERE player_id IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT f.anomaly_type, f.player_id, COALESCE(v.verdict, 'unreviewed') AS verdict, f.anomalies
  FROM f LEFT JOIN v USING (player_id)
  UNION ALL
  SELECT 'none', v.player_id, v.verdict, 0 FROM v WHERE v.player_id NOT IN (SELECT player_id FROM f)
)
SELECT anomaly_type, verdict, COUNT(*) AS players, SUM(anomalies) AS anomalies FROM t GROUP BY 1, 2
