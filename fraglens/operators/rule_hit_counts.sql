-- Per UTC day and rule: rows where it fires, rows where it fires first, distinct players hit.
WITH base AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, player_id,
         COALESCE(accuracy > 0.85, false) AS h1, COALESCE(reaction_time_ms < 100, false) AS h2,
         COALESCE(movement_speed > 15, false) AS h3, COALESCE(headshot_ratio > 0.6, false) AS h4,
         COALESCE(view_angle_change > 90, false) AS h5
  FROM raw_events WHERE event_time IS NOT NULL
), long AS (
  SELECT day, player_id, 'accuracy' AS rule, h1 AS hit, h1 AS first_hit FROM base
  UNION ALL SELECT day, player_id, 'reaction_time', h2, h2 AND NOT h1 FROM base
  UNION ALL SELECT day, player_id, 'speed', h3, h3 AND NOT (h1 OR h2) FROM base
  UNION ALL SELECT day, player_id, 'headshot_ratio', h4, h4 AND NOT (h1 OR h2 OR h3) FROM base
  UNION ALL SELECT day, player_id, 'view_snap', h5, h5 AND NOT (h1 OR h2 OR h3 OR h4) FROM base
)
SELECT day, rule, COUNT(*) FILTER (WHERE hit) AS hits, COUNT(*) FILTER (WHERE first_hit) AS first_hits,
       COUNT(DISTINCT CASE WHEN hit THEN player_id END) AS players
FROM long GROUP BY day, rule
