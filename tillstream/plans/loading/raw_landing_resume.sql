WITH messages AS (
    SELECT DISTINCT
        kafka_topic, kafka_partition, kafka_offset, lower(event_id) AS event_id, is_storable,
        next_offset AS resume_offset, coalesce(kafka_offset >= next_offset, true) AS was_read
    FROM decoded
    LEFT JOIN (SELECT * FROM latest_commits WHERE consumer_group = 'order-events-postgres-consumer')
        USING (kafka_topic, kafka_partition)
),
added AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, true AS is_new
    FROM messages
    ANTI JOIN raw_order_events by_id USING (event_id)
    ANTI JOIN raw_order_events by_position USING (kafka_topic, kafka_partition, kafka_offset)
    WHERE was_read AND is_storable
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_topic, kafka_partition, kafka_offset) = 1
)
SELECT
    kafka_topic,
    kafka_partition,
    resume_offset,
    count(is_new) AS inserted,
    count(*) FILTER (was_read AND is_storable AND is_new IS NULL) AS duplicate_skipped,
    count(*) FILTER (was_read AND NOT is_storable) AS invalid,
    coalesce(max(kafka_offset) FILTER (was_read) + 1, resume_offset) AS next_offset
FROM messages LEFT JOIN added USING (kafka_topic, kafka_partition, kafka_offset)
GROUP BY kafka_topic, kafka_partition, resume_offset
