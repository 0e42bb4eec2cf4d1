SELECT
    r.* EXCLUDE (id, received_at),
    IF(l.event_id IS NULL, 'inserted', 'position_taken') AS outcome,
    l.event_id AS blocking_event_id
FROM raw_order_events r LEFT JOIN spark_order_events l USING (kafka_topic, kafka_partition, kafka_offset)
WHERE r.event_id NOT IN (SELECT event_id FROM spark_order_events)
