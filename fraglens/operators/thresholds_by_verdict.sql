-- The five rules at five thresholds each, against each player's latest verdict.
WITH tried(metric, threshold) AS (VALUES
  ('accuracy', 0.75::DOUBLE), ('accuracy', 0.8), ('accuracy', 0.85), ('accuracy', 0.9), ('accuracy', 0.95),
  ('reaction_time_ms', 60), ('reaction_time_ms', 80), ('reaction_time_ms', 100), ('reaction_time_ms', 120), ('reaction_time_ms', 140),
  ('movement_speed', 10), ('movement_speed', 12.5), ('movement_speed', 15), ('movement_speed', 20), ('movement_speed', 30),
  ('headshot_ratio', 0.4), ('headshot_ratio', 0.5), ('headshot_ratio', 0.6), ('headshot_ratio', 0.7), ('headshot_ratio', 0.8),
  ('view_angle_change', 60), ('view_angle_change', 75), ('view_angle_change', 90), ('view_angle_change', 120), ('view_angle_change', 150)
), last AS (
  SELECT player_id, verdict FROM review_verdicts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY reviewed_at DESC, case_id DESC) = 1
), fired AS (
  SELECT t.metric, t.threshold, e.player_id, l.verdict
  FROM raw_events e JOIN tried t ON CASE t.metric
    WHEN 'accuracy' THEN e.accuracy > t.threshold WHEN 'reaction_time_ms' THEN e.reaction_time_ms < t.threshold
    WHEN 'movement_speed' THEN e.movement_speed > t.threshold WHEN 'headshot_ratio' THEN e.headshot_ratio > t.threshold
    ELSE e.view_angle_change > t.threshold END
  LEFT JOIN last l USING (player_id) WHERE e.player_id IS NOT NULL
), counted AS (
  SELECT t.metric, t.threshold, COUNT(f.player_id) AS flagged_events, COUNT(DISTINCT f.player_id) AS flagged_players,
         COUNT(DISTINCT f.player_id) FILTER (f.verdict = 'banned') AS banned,
         COUNT(DISTINCT f.player_id) FILTER (f.verdict = 'cleared') AS cleared
  FROM tried t LEFT JOIN fired f USING (metric, threshold) GROUP BY ALL
)
SELECT *, banned / NULLIF(banned + cleared, 0) AS precision,
       banned / NULLIF((SELECT COUNT(DISTINCT player_id) FROM raw_events JOIN last USING (player_id) WHERE verdict = 'banned'), 0) AS recall
FROM counted
