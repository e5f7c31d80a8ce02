-- Records, value bytes and keyless records per topic partition and UTC minute of broker time.
WITH once AS (
  SELECT DISTINCT ON (topic, topic_partition, msg_offset) * FROM telemetry_messages
)
SELECT topic_partition, date_trunc('minute', timezone('UTC', msg_time)) AS minute, COUNT(*) AS records,
       SUM(COALESCE(octet_length(msg_value), 0)) AS bytes,
       COUNT(*) FILTER (WHERE msg_key IS NULL) AS null_keys
FROM once GROUP BY 1, 2
