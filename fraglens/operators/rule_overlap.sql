-- Combinations of rules firing together, with event and distinct player counts.
WITH c AS (
  SELECT player_id, concat_ws('+',
      CASE WHEN accuracy > 0.85 THEN 'accuracy' END,
      CASE WHEN reaction_time_ms < 100 THEN 'reaction_time' END,
      CASE WHEN movement_speed > 15 THEN 'speed' END,
      CASE WHEN headshot_ratio > 0.6 THEN 'headshot_ratio' END,
      CASE WHEN view_angle_change > 90 THEN 'view_snap' END) AS combination
  FROM raw_events
  WHERE event_time IS NOT NULL
    AND (accuracy > 0.85 OR reaction_time_ms < 100 OR movement_speed > 15 OR headshot_ratio > 0.6 OR view_angle_change > 90)
)
SELECT combination, COUNT(*) AS events, COUNT(DISTINCT player_id) AS players FROM c GROUP BY combination
