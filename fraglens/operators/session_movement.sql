-- Step distance, time since the previous event, implied speed and path length within each session.
WITH o AS (
  SELECT event_id, event_time, player_id, session_id, position_x, position_y, position_z,
         ROW_NUMBER() OVER w AS pos,
         LAG(position_x) OVER w AS px, LAG(position_y) OVER w AS py, LAG(position_z) OVER w AS pz,
         LAG(event_time) OVER w AS pt
  FROM raw_events
  WHERE player_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY player_id, session_id ORDER BY event_time, event_id NULLS LAST, event_received)
), s AS (
  SELECT *, CASE WHEN pos = 1 THEN 0.0
                 ELSE sqrt(pow(position_x - px, 2) + pow(position_y - py, 2) + pow(position_z - pz, 2)) END AS step_distance,
            CASE WHEN pos = 1 THEN NULL ELSE (epoch_us(event_time) - epoch_us(pt)) / 1e6 END AS seconds_since_prev
  FROM o
)
SELECT event_id, event_time, player_id, session_id, step_distance, seconds_since_prev,
       CASE WHEN seconds_since_prev <> 0 THEN step_distance / seconds_since_prev END AS implied_speed,
       SUM(COALESCE(step_distance, 0)) OVER (PARTITION BY player_id, session_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS path_length
FROM s
