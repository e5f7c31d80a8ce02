-- Events within 30 seconds of a flagged one, with the merged clip they belong to.
WITH e AS (
  SELECT *, COALESCE(accuracy > 0.85 OR reaction_time_ms < 100 OR movement_speed > 15
                     OR headshot_ratio > 0.6 OR view_angle_change > 90, FALSE) AS flagged
  FROM raw_events WHERE player_id IS NOT NULL AND event_time IS NOT NULL
), f AS (
  SELECT player_id, event_time,
         CASE WHEN epoch_us(event_time) - epoch_us(LAG(event_time) OVER (PARTITION BY player_id ORDER BY event_time)) <= 60000000
              THEN 0 ELSE 1 END AS opens
  FROM e WHERE flagged
), n AS (
  SELECT player_id, event_time, SUM(opens) OVER (PARTITION BY player_id ORDER BY event_time) AS clip FROM f
), c AS (
  SELECT player_id, MIN(event_time) - INTERVAL 30 SECOND AS clip_start, MAX(event_time) + INTERVAL 30 SECOND AS clip_end,
         COUNT(*) AS clip_flags
  FROM n GROUP BY player_id, clip
)
SELECT e.player_id, clip_start, clip_end, clip_flags, event_time, event_id, session_id, match_id, event_type, flagged,
       accuracy, reaction_time_ms, movement_speed, headshot_ratio, view_angle_change
FROM e JOIN c ON c.player_id = e.player_id AND event_time BETWEEN clip_start AND clip_end
