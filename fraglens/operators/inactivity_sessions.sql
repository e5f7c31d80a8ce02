-- Each player's events split into sessions by more than 30 minutes of inactivity.
WITH o AS (
  SELECT player_id, event_time, session_id,
         CASE WHEN LAG(event_time) OVER (PARTITION BY player_id ORDER BY event_time) IS NULL
                OR epoch_us(event_time) - epoch_us(LAG(event_time) OVER (PARTITION BY player_id ORDER BY event_time)) > 1800000000
              THEN 1 ELSE 0 END AS is_start
  FROM raw_events WHERE player_id IS NOT NULL AND event_time IS NOT NULL
), s AS (
  SELECT *, SUM(is_start) OVER (PARTITION BY player_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sn FROM o
)
SELECT player_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS events,
       COUNT(DISTINCT session_id) AS client_sessions
FROM s GROUP BY player_id, sn
