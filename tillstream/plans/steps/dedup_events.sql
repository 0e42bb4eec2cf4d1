SELECT * EXCLUDE (kafka_timestamp)
FROM storable
ANTI JOIN raw_order_events by_id USING (event_id)
ANTI JOIN raw_order_events by_position USING (kafka_topic, kafka_partition, kafka_offset)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_topic, kafka_partition, kafka_offset) = 1
