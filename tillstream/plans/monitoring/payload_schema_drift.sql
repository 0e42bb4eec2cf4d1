SELECT
    entry.key AS field_name,
    CASE entry.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    entry.key IN (
        'event_id', 'order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'line_total', 'status', 'city',
        'event_time'
    ) AS declared,
    count(*) AS messages,
    min(kafka_timestamp) AS first_seen,
    max(kafka_timestamp) AS last_seen
FROM (SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, doc FROM decoded),
    json_each(doc) entry
GROUP BY ALL
