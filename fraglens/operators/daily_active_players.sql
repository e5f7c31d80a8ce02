-- Per UTC day: distinct players and sessions, events, first-time players.
WITH b AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, player_id, session_id
  FROM raw_events WHERE event_time IS NOT NULL
), firsts AS (
  SELECT day, COUNT(*) AS new_players
  FROM (SELECT player_id, MIN(day) AS day FROM b WHERE player_id IS NOT NULL GROUP BY player_id) GROUP BY day
)
SELECT d.day, d.players, d.sessions, d.events, COALESCE(f.new_players, 0) AS new_players
FROM (SELECT day, COUNT(DISTINCT player_id) AS players, COUNT(DISTINCT session_id) AS sessions, COUNT(*) AS events
      FROM b GROUP BY day) d
LEFT JOIN firsts f ON d.day = f.day
