-- Whole-history summary per player.
SELECT player_id, MIN(event_time) AS first_event, MAX(event_time) AS last_event,
       COUNT(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS active_days, COUNT(*) AS total_events,
       COUNT(DISTINCT session_id) AS total_sessions, COUNT(DISTINCT match_id) AS total_matches,
       SUM(kills) AS total_kills, SUM(deaths) AS total_deaths,
       AVG(accuracy) AS avg_accuracy, AVG(reaction_time_ms) AS avg_reaction_time_ms
FROM raw_events WHERE player_id IS NOT NULL GROUP BY player_id
