SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, m.event_id, m.order_id, m.status, m.line_total,
    r.event_id IS NOT NULL AS position_taken
FROM storable m
JOIN latest_commits USING (kafka_topic, kafka_partition)
LEFT JOIN raw_order_events r USING (kafka_topic, kafka_partition, kafka_offset)
WHERE consumer_group = 'order-events-postgres-consumer'
    AND kafka_offset < next_offset
    AND m.event_id NOT IN (SELECT event_id FROM raw_order_events)
