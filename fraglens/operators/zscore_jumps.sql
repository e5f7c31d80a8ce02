-- Player-days whose mean accuracy is over three standard deviations above the previous week.
WITH d AS (
  SELECT player_id, CAST(timezone('UTC', event_time) AS DATE) AS day, AVG(accuracy) AS day_mean, COUNT(*) AS day_events
  FROM raw_events
  WHERE player_id IS NOT NULL AND event_time IS NOT NULL AND accuracy IS NOT NULL AND NOT isnan(accuracy)
  GROUP BY 1, 2
), b AS (
  SELECT d.*,
         COUNT(day_mean) OVER w AS base_days, AVG(day_mean) OVER w AS base_mean, STDDEV_SAMP(day_mean) OVER w AS base_std
  FROM d
  WINDOW w AS (PARTITION BY player_id ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT player_id, day, day_mean, day_events, base_days, base_mean, base_std, (day_mean - base_mean) / base_std AS z
FROM b WHERE base_days >= 3 AND base_std > 0 AND (day_mean - base_mean) / base_std > 3
