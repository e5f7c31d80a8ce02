-- Per review case, the newest daily features of the player written by the time of the review.
SELECT v.case_id, v.player_id, v.reviewed_at, v.verdict, f.feature_date, f.last_updated,
       f.total_sessions, f.total_matches, f.total_events, f.total_kills, f.total_deaths, f.total_assists,
       f.kd_ratio, f.avg_accuracy, f.avg_reaction_time_ms, f.avg_movement_speed, f.avg_headshot_ratio,
       f.max_accuracy, f.min_reaction_time_ms, f.max_movement_speed, f.total_anomalies, f.risk_score
FROM review_verdicts v
LEFT JOIN player_features_daily f ON f.player_id = v.player_id AND f.last_updated <= v.reviewed_at
QUALIFY ROW_NUMBER() OVER (PARTITION BY v.case_id ORDER BY
  f.feature_date DESC NULLS LAST, f.last_updated DESC NULLS LAST, f.total_sessions DESC NULLS LAST,
  f.total_matches DESC NULLS LAST, f.total_events DESC NULLS LAST, f.total_kills DESC NULLS LAST,
  f.total_deaths DESC NULLS LAST, f.total_assists DESC NULLS LAST, f.kd_ratio DESC NULLS LAST,
  f.avg_accuracy DESC NULLS LAST, f.avg_reaction_time_ms DESC NULLS LAST, f.avg_movement_speed DESC NULLS LAST,
  f.avg_headshot_ratio DESC NULLS LAST, f.max_accuracy DESC NULLS LAST, f.min_reaction_time_ms DESC NULLS LAST,
  f.max_movement_speed DESC NULLS LAST, f.total_anomalies DESC NULLS LAST, f.risk_score DESC NULLS LAST) = 1
