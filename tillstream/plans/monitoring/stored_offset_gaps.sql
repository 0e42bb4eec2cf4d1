WITH positions AS (
    SELECT 'raw_order_events' AS table_name, kafka_topic, kafka_partition, kafka_offset FROM raw_order_events
    UNION ALL
    SELECT 'spark_order_events', kafka_topic, kafka_partition, kafka_offset FROM spark_order_events
),
gaps AS (
    SELECT table_name, kafka_topic, kafka_partition, kafka_offset + 1 AS gap_start,
        lead(kafka_offset) OVER (PARTITION BY table_name, kafka_topic, kafka_partition ORDER BY kafka_offset) - 1
            AS gap_end
    FROM positions
    QUALIFY gap_start <= gap_end
)
SELECT g.table_name, g.kafka_topic, g.kafka_partition, gap_start, gap_end, gap_end - gap_start + 1 AS missing,
    count(p.kafka_offset) AS in_other_table
FROM gaps g
LEFT JOIN positions p
    ON p.table_name <> g.table_name AND p.kafka_topic = g.kafka_topic AND p.kafka_partition = g.kafka_partition
    AND p.kafka_offset BETWEEN gap_start AND gap_end
GROUP BY ALL
