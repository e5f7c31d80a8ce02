-- The ten riskiest players of each day (latest version of each key).
WITH f AS (
  SELECT feature_date, player_id, arg_max(risk_score, last_updated) AS risk_score,
         arg_max(total_anomalies, last_updated) AS total_anomalies
  FROM player_features_daily GROUP BY 1, 2
), r AS (
  SELECT feature_date, CAST(ROW_NUMBER() OVER (PARTITION BY feature_date ORDER BY risk_score DESC, player_id) AS INTEGER) AS rank,
         player_id, risk_score, total_anomalies
  FROM f WHERE risk_score IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
