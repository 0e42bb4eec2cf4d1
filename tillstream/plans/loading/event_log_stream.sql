SELECT event_id, order_id, customer_id, product_id, quantity, unit_price, line_total, status, city, event_time,
    kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
FROM (
    SELECT * FROM spark_order_events
    UNION ALL BY NAME
    SELECT *
    FROM storable
    ANTI JOIN spark_order_events by_id USING (event_id)
    ANTI JOIN spark_order_events by_position USING (kafka_topic, kafka_partition, kafka_offset)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_topic, kafka_partition, kafka_offset) = 1
)
