-- Per player-day (latest version of each key): risk, trailing seven-day mean and count, change from the previous day.
WITH f AS (
  SELECT feature_date, player_id, arg_max(risk_score, last_updated) AS risk_score
  FROM player_features_daily GROUP BY 1, 2
)
SELECT feature_date, player_id, risk_score,
       AVG(risk_score) OVER w AS risk_7d, COUNT(risk_score) OVER w AS days_7d,
       risk_score - (SELECT p.risk_score FROM f p WHERE p.player_id = f.player_id AND p.feature_date = f.feature_date - 1) AS delta
FROM f WHERE player_id IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY feature_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
