-- Per session: most kills in a run without dying, number of runs, death rows.
WITH o AS (
  SELECT player_id, session_id, kills, COALESCE(deaths > 0, false) AS is_death,
         SUM(CASE WHEN COALESCE(deaths > 0, false) THEN 1 ELSE 0 END) OVER (
           PARTITION BY player_id, session_id
           ORDER BY event_time, event_id NULLS LAST, event_received ROWS UNBOUNDED PRECEDING) AS run
  FROM raw_events WHERE player_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
), runs AS (
  SELECT player_id, session_id, run, COALESCE(SUM(kills), 0) AS k FROM o WHERE NOT is_death GROUP BY 1, 2, 3
), s AS (
  SELECT player_id, session_id, COUNT(*) FILTER (WHERE is_death) AS death_rows FROM o GROUP BY 1, 2
)
SELECT s.player_id, s.session_id, COALESCE(MAX(runs.k), 0) AS best_streak_kills, COUNT(runs.run) AS streaks,
       s.death_rows
FROM s LEFT JOIN runs ON s.player_id = runs.player_id AND s.session_id = runs.session_id
GROUP BY s.player_id, s.session_id, s.death_rows
