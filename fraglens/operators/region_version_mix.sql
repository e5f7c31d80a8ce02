-- Per normalised region and client version: events, players, flagged share.
SELECT lower(regexp_replace(region, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS region, client_version, COUNT(*) AS events, COUNT(DISTINCT player_id) AS players,
       COUNT(*) FILTER (WHERE accuracy > 0.85 OR reaction_time_ms < 100 OR movement_speed > 15
                        OR headshot_ratio > 0.6 OR view_angle_change > 90) / COUNT(*) AS flagged_share
FROM raw_events GROUP BY 1, 2
