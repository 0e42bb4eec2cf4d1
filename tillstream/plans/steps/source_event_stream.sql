SELECT
    msg_topic AS kafka_topic,
    msg_partition AS kafka_partition,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset
FROM order_topic
GROUP BY ALL
