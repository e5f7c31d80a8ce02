-- Missing offsets between neighbouring present offsets of each topic partition.
WITH o AS (SELECT DISTINCT topic, topic_partition, msg_offset FROM telemetry_messages),
n AS (
  SELECT topic, topic_partition, msg_offset AS after_offset,
         LEAD(msg_offset) OVER (PARTITION BY topic, topic_partition ORDER BY msg_offset) AS before_offset
  FROM o
)
SELECT topic, topic_partition, after_offset, before_offset, before_offset - after_offset - 1 AS missing
FROM n WHERE before_offset - after_offset > 1
