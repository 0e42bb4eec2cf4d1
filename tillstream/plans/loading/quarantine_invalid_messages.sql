WITH faults AS (
    SELECT DISTINCT
        kafka_topic, kafka_partition, kafka_offset, msg_value AS payload,
        doc IS NULL AS not_object,
        list_filter(
            ['event_id', 'order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'line_total', 'status',
                'event_time'],
            lambda field: NOT list_contains(json_keys(doc), field)
        )[1] AS missing,
        CASE
            WHEN event_id IS NULL THEN 'event_id'
            WHEN order_id IS NULL THEN 'order_id'
            WHEN customer_id IS NULL THEN 'customer_id'
            WHEN product_id IS NULL THEN 'product_id'
            WHEN quantity IS NULL THEN 'quantity'
            WHEN unit_price IS NULL THEN 'unit_price'
            WHEN line_total IS NULL THEN 'line_total'
            WHEN status IS NULL THEN 'status'
            WHEN event_time IS NULL THEN 'event_time'
        END AS unreadable,
        IF(regexp_full_match(lower(event_id), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'), NULL, 'event_id') AS bad_id,
        CASE WHEN quantity <= 0 THEN 'quantity' WHEN unit_price < 0 THEN 'unit_price' ELSE 'line_total' END AS beyond
    FROM decoded
    WHERE NOT is_storable
)
SELECT
    kafka_topic, kafka_partition, kafka_offset,
    CASE
        WHEN not_object THEN 'not_object'
        WHEN missing IS NOT NULL THEN 'missing_key'
        WHEN unreadable IS NOT NULL THEN 'bad_value'
        WHEN bad_id IS NOT NULL THEN 'bad_event_id'
        ELSE 'out_of_range'
    END AS reason,
    IF(not_object, NULL, coalesce(missing, unreadable, bad_id, beyond)) AS field_name,
    payload
FROM faults
