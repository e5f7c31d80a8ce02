-- The five riskiest stored player-days for review.
SELECT player_id, avg_accuracy, max_movement_speed, total_anomalies, risk_score
FROM player_features_daily
ORDER BY risk_score DESC NULLS LAST, feature_date ASC NULLS LAST, player_id ASC NULLS LAST
LIMIT 5
