SELECT
    delivery_hour,
    kafka_topic,
    kafka_partition,
    count(*) AS rows_stored,
    min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset,
    sum(line_total)::DECIMAL(24, 2) AS amount
FROM (
    SELECT *, date_trunc('hour', kafka_timestamp) AS delivery_hour
    FROM storable
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY delivery_hour, kafka_topic, kafka_partition, kafka_offset
    ) = 1
)
GROUP BY ALL
