-- Per player whose standing verdict is a ban: first flag, ban review time, lead time in days, flags before the ban.
WITH v AS (
  SELECT player_id, arg_max(verdict, (reviewed_at, case_id)) AS verdict,
         arg_max(reviewed_at, (reviewed_at, case_id)) AS banned_at
  FROM review_verdicts GROUP BY player_id
), b AS (SELECT player_id, banned_at FROM v WHERE verdict = 'banned'),
f AS (
  SELECT a.player_id, MIN(a.event_time) AS first_flagged,
         COUNT(*) FILTER (WHERE a.event_time <= b.banned_at) AS anomalies_before_ban
  FROM anomaly_events a JOIN b USING (player_id)
  WHERE a.event_time IS NOT NULL
  GROUP BY a.player_id
)
SELECT b.player_id, f.first_flagged, b.banned_at,
       (epoch_us(b.banned_at) - epoch_us(f.first_flagged)) / 86400000000.0 AS lead_days,
       COALESCE(f.anomalies_before_ban, 0) AS anomalies_before_ban
FROM b LEFT JOIN f USING (player_id)
