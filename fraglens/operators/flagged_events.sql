-- One evidence row per raw event that breaks any of the five ordered rules.
SELECT event_id, event_time, player_id, session_id, match_id,
       CASE WHEN accuracy > 0.85 THEN 'aimbot'
            WHEN reaction_time_ms < 100 THEN 'aimbot'
            WHEN movement_speed > 15 THEN 'speedhack'
            WHEN headshot_ratio > 0.6 THEN 'aimbot'
            WHEN view_angle_change > 90 THEN 'aimbot' END AS anomaly_type,
       CASE WHEN accuracy > 0.85 THEN 'accuracy=' || (CASE WHEN isnan(accuracy) THEN 'NaN' ELSE printf('%.4f', round(accuracy, 4)) END)
            WHEN reaction_time_ms < 100 THEN 'reaction_time=' || CAST(reaction_time_ms AS VARCHAR) || 'ms'
            WHEN movement_speed > 15 THEN 'speed=' || (CASE WHEN isnan(movement_speed) THEN 'NaN' ELSE printf('%.4f', round(movement_speed, 4)) END) || 'm/s'
            WHEN headshot_ratio > 0.6 THEN 'headshot_ratio=' || (CASE WHEN isnan(headshot_ratio) THEN 'NaN' ELSE printf('%.4f', round(headshot_ratio, 4)) END)
            WHEN view_angle_change > 90 THEN 'view_snap=' || (CASE WHEN isnan(view_angle_change) THEN 'NaN' ELSE printf('%.4f', round(view_angle_change, 4)) END) || 'deg' END AS anomaly_reason,
       CASE WHEN accuracy > 0.95 OR movement_speed > 30 THEN 'critical'
            WHEN accuracy > 0.90 OR movement_speed > 20 THEN 'high'
            ELSE 'medium' END AS severity,
       accuracy AS original_accuracy, reaction_time_ms AS original_reaction_time_ms,
       movement_speed AS original_movement_speed, headshot_ratio AS original_headshot_ratio,
       view_angle_change AS original_view_angle_change,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM raw_events
WHERE event_time IS NOT NULL
  AND (accuracy > 0.85 OR reaction_time_ms < 100 OR movement_speed > 15 OR headshot_ratio > 0.6 OR view_angle_change > 90)
