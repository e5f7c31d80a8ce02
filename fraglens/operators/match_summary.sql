-- One row per match: span, players, sessions, events, kills, deaths, flagged events and players.
WITH b AS (
  SELECT *, COALESCE(accuracy > 0.85 OR reaction_time_ms < 100 OR movement_speed > 15
                     OR headshot_ratio > 0.6 OR view_angle_change > 90, false) AS flagged
  FROM raw_events WHERE match_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT match_id, MIN(event_time) AS start_time, MAX(event_time) AS end_time,
       COUNT(DISTINCT player_id) AS players, COUNT(DISTINCT session_id) AS sessions, COUNT(*) AS events,
       COALESCE(SUM(kills), 0) AS kills, COALESCE(SUM(deaths), 0) AS deaths,
       COUNT(*) FILTER (WHERE flagged) AS flagged_events,
       COUNT(DISTINCT CASE WHEN flagged THEN player_id END) AS flagged_players
FROM b GROUP BY match_id
