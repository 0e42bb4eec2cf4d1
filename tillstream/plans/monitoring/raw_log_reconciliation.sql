WITH compared AS (
    SELECT
        event_id,
        CASE WHEN l.id IS NULL THEN 'raw_only' WHEN r.id IS NULL THEN 'log_only' ELSE 'differs' END AS verdict,
        concat_ws(
            ',',
            IF(r.order_id IS DISTINCT FROM l.order_id, 'order_id', NULL),
            IF(r.customer_id IS DISTINCT FROM l.customer_id, 'customer_id', NULL),
            IF(r.product_id IS DISTINCT FROM l.product_id, 'product_id', NULL),
            IF(r.quantity IS DISTINCT FROM l.quantity, 'quantity', NULL),
            IF(r.unit_price IS DISTINCT FROM l.unit_price, 'unit_price', NULL),
            IF(r.line_total IS DISTINCT FROM l.line_total, 'line_total', NULL),
            IF(r.status IS DISTINCT FROM l.status, 'status', NULL),
            IF(r.city IS DISTINCT FROM l.city, 'city', NULL),
            IF(r.event_time IS DISTINCT FROM l.event_time, 'event_time', NULL),
            IF(r.kafka_topic IS DISTINCT FROM l.kafka_topic, 'kafka_topic', NULL),
            IF(r.kafka_partition IS DISTINCT FROM l.kafka_partition, 'kafka_partition', NULL),
            IF(r.kafka_offset IS DISTINCT FROM l.kafka_offset, 'kafka_offset', NULL)
        ) AS unequal,
        coalesce(r.event_time, l.event_time) AS event_time
    FROM raw_order_events r FULL JOIN spark_order_events l USING (event_id)
)
SELECT event_id, verdict, IF(verdict = 'differs', unequal, NULL) AS differing_columns, event_time
FROM compared
WHERE unequal <> ''
