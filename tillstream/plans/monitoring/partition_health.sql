WITH positions AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, msg_key, msg_value, order_id, count(*) AS copies
    FROM decoded
    GROUP BY ALL
),
keyed AS (
    SELECT *, coalesce(octet_length(msg_key), 0) > 0 AS has_key,
        count(*) OVER (PARTITION BY kafka_topic, kafka_partition, msg_key) AS key_messages,
        count(*) OVER (PARTITION BY kafka_topic) AS topic_messages
    FROM positions
)
SELECT
    kafka_topic,
    kafka_partition,
    count(*) AS messages,
    sum(copies - 1)::BIGINT AS repeated_rows,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) FILTER (NOT has_key) AS keyless,
    count(*) FILTER (has_key AND msg_key <> encode(order_id::VARCHAR)) AS wrong_key,
    max(IF(has_key, key_messages, 0)) AS top_key_messages,
    count(*) / max(topic_messages) AS topic_share
FROM keyed
GROUP BY ALL
