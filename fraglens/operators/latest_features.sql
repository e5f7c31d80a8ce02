-- Twenty feature rows of the newest days, riskiest first, one global limit.
SELECT feature_date, player_id, total_kills, total_deaths, kd_ratio, avg_accuracy, risk_score
FROM player_features_daily
ORDER BY feature_date DESC NULLS LAST, risk_score DESC NULLS LAST, player_id ASC NULLS LAST
LIMIT 20
