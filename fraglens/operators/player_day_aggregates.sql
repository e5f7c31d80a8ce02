-- Per UTC day and player: activity, combat totals and metric statistics, before scoring.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS feature_date, player_id,
       COUNT(DISTINCT session_id) AS total_sessions, COUNT(DISTINCT match_id) AS total_matches,
       COUNT(event_id) AS total_events, SUM(kills) AS total_kills, SUM(deaths) AS total_deaths,
       SUM(assists) AS total_assists, AVG(accuracy) AS avg_accuracy, AVG(reaction_time_ms) AS avg_reaction_time_ms,
       AVG(movement_speed) AS avg_movement_speed, AVG(headshot_ratio) AS avg_headshot_ratio,
       MAX(accuracy) AS max_accuracy, MIN(reaction_time_ms) AS min_reaction_time_ms,
       MAX(movement_speed) AS max_movement_speed
FROM raw_events
WHERE player_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
