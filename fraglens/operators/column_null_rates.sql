-- NULL and NaN counts per event_date and column of the raw table.
SELECT event_date, 'event_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE event_id IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'event_time' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE event_time IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'event_received' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE event_received IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'player_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE player_id IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'session_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE session_id IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'match_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE match_id IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'event_type' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE event_type IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'position_x' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE position_x IS NULL) AS null_values, COUNT(*) FILTER (WHERE isnan(position_x)) AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'position_y' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE position_y IS NULL) AS null_values, COUNT(*) FILTER (WHERE isnan(position_y)) AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'position_z' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE position_z IS NULL) AS null_values, COUNT(*) FILTER (WHERE isnan(position_z)) AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'rotation_yaw' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE rotation_yaw IS NULL) AS null_values, COUNT(*) FILTER (WHERE isnan(rotation_yaw)) AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'rotation_pitch' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE rotation_pitch IS NULL) AS null_values, COUNT(*) FILTER (WHERE isnan(rotation_pitch)) AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'health' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE health IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'ammo' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ammo IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'weapon_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE weapon_id IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'team_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE team_id IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'is_alive' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_alive IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'kills' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE kills IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'deaths' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE deaths IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'assists' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE assists IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'damage_dealt' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE damage_dealt IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'damage_taken' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE damage_taken IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'movement_speed' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE movement_speed IS NULL) AS null_values, COUNT(*) FILTER (WHERE isnan(movement_speed)) AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'reaction_time_ms' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE reaction_time_ms IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'accuracy' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE accuracy IS NULL) AS null_values, COUNT(*) FILTER (WHERE isnan(accuracy)) AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'headshot_ratio' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE headshot_ratio IS NULL) AS null_values, COUNT(*) FILTER (WHERE isnan(headshot_ratio)) AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'view_angle_change' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE view_angle_change IS NULL) AS null_values, COUNT(*) FILTER (WHERE isnan(view_angle_change)) AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'distance_traveled' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE distance_traveled IS NULL) AS null_values, COUNT(*) FILTER (WHERE isnan(distance_traveled)) AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'client_version' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE client_version IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
UNION ALL
SELECT event_date, 'region' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE region IS NULL) AS null_values, 0 AS nan_values FROM raw_events GROUP BY event_date
