WITH to_read AS (
    SELECT DISTINCT msg_topic AS kafka_topic, msg_partition AS kafka_partition, msg_offset, msg_timestamp,
        unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
    FROM order_topic
)
SELECT
    consumer_group,
    kafka_topic,
    kafka_partition,
    next_offset AS committed_offset,
    max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread_messages,
    min(msg_timestamp) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread,
    coalesce(next_offset < min(msg_offset), false) AS expired
FROM to_read LEFT JOIN latest_commits USING (consumer_group, kafka_topic, kafka_partition)
GROUP BY consumer_group, kafka_topic, kafka_partition, next_offset
