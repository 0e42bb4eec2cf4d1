SELECT
    msg_topic AS kafka_topic, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
    msg_timestamp AS kafka_timestamp, msg_key, msg_value,
    count(*) OVER same_key - 1 AS superseded
FROM (SELECT DISTINCT * FROM order_topic WHERE octet_length(msg_key) > 0)
WINDOW same_key AS (PARTITION BY msg_topic, msg_partition, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
