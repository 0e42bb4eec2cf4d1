SELECT kafka_topic, kafka_partition, kafka_offset, rule_name
FROM decoded, LATERAL (VALUES
    ('event_id_not_null', event_id IS NULL),
    ('order_id_not_null', order_id IS NULL),
    ('customer_id_not_null', customer_id IS NULL),
    ('product_id_not_null', product_id IS NULL),
    ('quantity_not_null', quantity IS NULL),
    ('unit_price_not_null', unit_price IS NULL),
    ('line_total_not_null', line_total IS NULL),
    ('status_not_null', status IS NULL),
    ('event_time_not_null', event_time IS NULL),
    ('event_id_uuid', NOT regexp_full_match(lower(event_id), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')),
    ('quantity_positive', quantity <= 0),
    ('unit_price_not_negative', unit_price < 0),
    ('line_total_not_negative', line_total < 0)
) checks(rule_name, broken)
WHERE broken
