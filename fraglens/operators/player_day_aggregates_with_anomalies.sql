-- Player-day aggregates with the anomaly rows and types of the same player and UTC day attached.
WITH s AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS feature_date, player_id,
         COUNT(DISTINCT session_id) AS total_sessions, COUNT(DISTINCT match_id) AS total_matches,
         COUNT(event_id) AS total_events, SUM(kills) AS total_kills, SUM(deaths) AS total_deaths,
         SUM(assists) AS total_assists, AVG(accuracy) AS avg_accuracy, AVG(reaction_time_ms) AS avg_reaction_time_ms,
         AVG(movement_speed) AS avg_movement_speed, AVG(headshot_ratio) AS avg_headshot_ratio,
         MAX(accuracy) AS max_accuracy, MIN(reaction_time_ms) AS min_reaction_time_ms,
         MAX(movement_speed) AS max_movement_speed
  FROM raw_events WHERE player_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
), a AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS feature_date, player_id, COUNT(*) AS n,
         list_sort(list_distinct(list(anomaly_type))) AS types
  FROM anomaly_events WHERE player_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
)
SELECT s.*, COALESCE(a.n, 0) AS total_anomalies, COALESCE(a.types, []) AS anomaly_types
FROM s LEFT JOIN a ON s.feature_date = a.feature_date AND s.player_id = a.player_id
