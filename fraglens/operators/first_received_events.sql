-- One row per event id: the copy received first.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY event_received) AS rn
  FROM raw_events WHERE event_id IS NOT NULL
) WHERE rn = 1
