WITH unpacked AS (
    SELECT
        kafka_topic, kafka_partition, kafka_offset,
        CASE json_type(document)
            WHEN 'OBJECT' THEN document
            WHEN 'ARRAY' THEN IF(json_array_length(document) = 1, (document -> 0)::VARCHAR, NULL)
            WHEN 'VARCHAR' THEN IF(json_valid(document ->> '$'), document ->> '$', NULL)
        END AS doc
    FROM decoded
    WHERE NOT is_storable
),
repaired AS (
    SELECT
        lower(doc ->> 'event_id') AS event_id,
        IF(json_type(doc, '$.order_id') LIKE '%BIGINT' OR regexp_full_match(doc ->> 'order_id', '[0-9]+'),
            TRY_CAST(doc ->> 'order_id' AS BIGINT), NULL) AS order_id,
        IF(json_type(doc, '$.customer_id') LIKE '%BIGINT' OR regexp_full_match(doc ->> 'customer_id', '[0-9]+'),
            TRY_CAST(doc ->> 'customer_id' AS BIGINT), NULL) AS customer_id,
        IF(json_type(doc, '$.product_id') LIKE '%BIGINT' OR regexp_full_match(doc ->> 'product_id', '[0-9]+'),
            TRY_CAST(doc ->> 'product_id' AS BIGINT), NULL) AS product_id,
        IF(json_type(doc, '$.quantity') LIKE '%BIGINT' OR regexp_full_match(doc ->> 'quantity', '[0-9]+'),
            TRY_CAST(doc ->> 'quantity' AS INTEGER), NULL) AS quantity,
        TRY_CAST(round(TRY_CAST(doc ->> 'unit_price' AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) AS unit_price,
        TRY_CAST(round(TRY_CAST(doc ->> 'line_total' AS DECIMAL(38, 20)), 2) AS DECIMAL(14, 2)) AS line_total,
        doc ->> 'status' AS status,
        doc ->> 'city' AS city,
        CASE
            WHEN json_type(doc, '$.event_time') = 'VARCHAR' THEN TRY_CAST(doc ->> 'event_time' AS TIMESTAMPTZ)
            WHEN json_type(doc, '$.event_time') LIKE '%BIGINT'
                AND TRY_CAST(doc ->> 'event_time' AS BIGINT) BETWEEN -62135596800 AND 253402300799
                THEN to_timestamp(CAST(doc ->> 'event_time' AS BIGINT))
        END AS event_time,
        kafka_topic, kafka_partition, kafka_offset
    FROM unpacked
)
SELECT *
FROM repaired
ANTI JOIN storable USING (event_id)
ANTI JOIN raw_order_events by_id USING (event_id)
ANTI JOIN raw_order_events by_position USING (kafka_topic, kafka_partition, kafka_offset)
WHERE regexp_full_match(event_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND status IS NOT NULL AND event_time IS NOT NULL
    AND quantity > 0 AND unit_price >= 0 AND line_total >= 0
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_topic, kafka_partition, kafka_offset) = 1
