-- Ban rate per half-unit band of a player's highest daily risk.
WITH v AS (
  SELECT player_id, arg_max(verdict, (reviewed_at, case_id)) AS verdict FROM review_verdicts GROUP BY player_id
), p AS (
  SELECT player_id, MAX(risk_score) AS max_risk FROM player_features_daily
  WHERE risk_score IS NOT NULL AND player_id IS NOT NULL GROUP BY player_id
)
SELECT floor(max_risk / 0.5) * 0.5 AS bucket, COUNT(*) AS players,
       COUNT(*) FILTER (WHERE verdict = 'banned') AS banned,
       COUNT(*) FILTER (WHERE verdict = 'banned') / COUNT(*) AS ban_rate
FROM p JOIN v USING (player_id) WHERE verdict IN ('banned', 'cleared')
GROUP BY 1
