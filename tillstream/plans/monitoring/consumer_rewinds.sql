SELECT
    consumer_group, kafka_topic, kafka_partition, committed_at,
    lag(min(next_offset)) OVER history AS previous_offset,
    min(next_offset) AS next_offset
FROM offset_commits
GROUP BY consumer_group, kafka_topic, kafka_partition, committed_at
WINDOW history AS (PARTITION BY consumer_group, kafka_topic, kafka_partition ORDER BY committed_at)
QUALIFY min(next_offset) < previous_offset
