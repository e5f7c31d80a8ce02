-- Per weapon: events, players, kills, mean accuracy and headshot ratio, flagged share.
SELECT weapon_id, COUNT(*) AS events, COUNT(DISTINCT player_id) AS players,
       COALESCE(SUM(kills), 0) AS kills, AVG(accuracy) AS avg_accuracy, AVG(headshot_ratio) AS avg_headshot_ratio,
       COUNT(*) FILTER (WHERE accuracy > 0.85 OR reaction_time_ms < 100 OR movement_speed > 15
                        OR headshot_ratio > 0.6 OR view_angle_change > 90) / COUNT(*) AS flagged_share
FROM raw_events WHERE weapon_id IS NOT NULL GROUP BY weapon_id
