-- Per (player, client session): events and the share of them on which each rule fires.
SELECT player_id, session_id, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE accuracy > 0.85) / COUNT(*) AS accuracy_share,
       COUNT(*) FILTER (WHERE reaction_time_ms < 100) / COUNT(*) AS reaction_time_share,
       COUNT(*) FILTER (WHERE movement_speed > 15) / COUNT(*) AS speed_share,
       COUNT(*) FILTER (WHERE headshot_ratio > 0.6) / COUNT(*) AS headshot_ratio_share,
       COUNT(*) FILTER (WHERE view_angle_change > 90) / COUNT(*) AS view_snap_share,
       COUNT(*) FILTER (WHERE accuracy > 0.85 OR reaction_time_ms < 100 OR movement_speed > 15
                        OR headshot_ratio > 0.6 OR view_angle_change > 90) / COUNT(*) AS flagged_share
FROM raw_events
WHERE player_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY player_id, session_id
