-- The ten riskiest stored player-days.
SELECT player_id, total_kills, total_deaths, kd_ratio, avg_accuracy, risk_score
FROM player_features_daily
ORDER BY risk_score DESC NULLS LAST, feature_date ASC NULLS LAST, player_id ASC NULLS LAST
LIMIT 10
