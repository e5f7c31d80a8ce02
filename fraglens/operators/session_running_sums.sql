-- Running kills, deaths, assists and damage dealt within each session.
SELECT event_id, event_time, event_received, player_id, session_id,
       SUM(COALESCE(kills, 0)) OVER w AS run_kills, SUM(COALESCE(deaths, 0)) OVER w AS run_deaths,
       SUM(COALESCE(assists, 0)) OVER w AS run_assists, SUM(COALESCE(damage_dealt, 0)) OVER w AS run_damage_dealt
FROM raw_events
WHERE player_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY player_id, session_id ORDER BY event_time, event_id NULLS LAST, event_received
             ROWS UNBOUNDED PRECEDING)
