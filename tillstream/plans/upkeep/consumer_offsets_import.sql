SELECT
    consumer_group, kafka_topic, kafka_partition, next_offset AS committed_offset,
    CASE
        WHEN least_offset IS NULL THEN 'partition_gone'
        WHEN next_offset IS NULL THEN 'no_commit'
        WHEN next_offset NOT BETWEEN least_offset AND CAST(greatest_offset AS HUGEINT) + 1 THEN 'out_of_range'
        ELSE 'resumed'
    END AS verdict,
    IF(verdict = 'resumed', next_offset, least_offset) AS start_offset
FROM (
    SELECT
        consumer_group, msg_topic AS kafka_topic, msg_partition AS kafka_partition,
        min(msg_offset) AS least_offset, max(msg_offset) AS greatest_offset
    FROM order_topic, (SELECT DISTINCT consumer_group FROM offset_commits)
    GROUP BY ALL
)
FULL JOIN latest_commits USING (consumer_group, kafka_topic, kafka_partition)
