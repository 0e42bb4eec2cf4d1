-- Definitions that the statements in the subfolders share.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(try(decode(msg_value))) THEN try(decode(msg_value)) END AS document
    FROM order_topic
),
objects AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS doc FROM documents
),
fields AS (
    SELECT
        msg_topic AS kafka_topic, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
        msg_timestamp AS kafka_timestamp, msg_key, msg_value, document, doc,
        doc ->> 'event_id' AS event_id,
        IF(json_type(doc, '$.order_id') LIKE '%BIGINT', TRY_CAST(doc ->> 'order_id' AS BIGINT), NULL) AS order_id,
        IF(json_type(doc, '$.customer_id') LIKE '%BIGINT', TRY_CAST(doc ->> 'customer_id' AS BIGINT), NULL)
            AS customer_id,
        IF(json_type(doc, '$.product_id') LIKE '%BIGINT', TRY_CAST(doc ->> 'product_id' AS BIGINT), NULL) AS product_id,
        IF(json_type(doc, '$.quantity') LIKE '%BIGINT', TRY_CAST(doc ->> 'quantity' AS INTEGER), NULL) AS quantity,
        TRY_CAST(round(TRY_CAST(doc ->> 'unit_price' AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) AS unit_price,
        TRY_CAST(round(TRY_CAST(doc ->> 'line_total' AS DECIMAL(38, 20)), 2) AS DECIMAL(14, 2)) AS line_total,
        doc ->> 'status' AS status,
        doc ->> 'city' AS city,
        CASE
            WHEN json_type(doc, '$.event_time') = 'VARCHAR' THEN TRY_CAST(doc ->> 'event_time' AS TIMESTAMPTZ)
            WHEN json_type(doc, '$.event_time') LIKE '%BIGINT'
                AND TRY_CAST(doc ->> 'event_time' AS BIGINT) BETWEEN -62135596800 AND 253402300799
                THEN to_timestamp(CAST(doc ->> 'event_time' AS BIGINT))
        END AS event_time
    FROM objects
),
decoded AS (
    SELECT
        *,
        coalesce(
            regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
            AND status IS NOT NULL AND event_time IS NOT NULL
            AND quantity > 0 AND unit_price >= 0 AND line_total >= 0,
            false
        ) AS is_storable,
        coalesce(
            event_id IS NOT NULL AND event_time IS NOT NULL AND quantity > 0 AND line_total >= 0 AND status = 'paid',
            false
        ) AS is_sale
    FROM fields
),
storable AS (
    SELECT
        lower(event_id) AS event_id, order_id, customer_id, product_id, quantity, unit_price, line_total, status,
        city, event_time, kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
    FROM decoded
    WHERE is_storable
),
sales AS (
    SELECT
        *,
        date_trunc('minute', event_time) AS window_start,
        date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
        date_trunc('hour', kafka_timestamp) AS delivery_hour
    FROM decoded
    WHERE is_sale
),
delivered_sales AS (
    SELECT *, coalesce(window_end <= cutoff, false) AS is_dropped
    FROM (
        SELECT
            *,
            max(event_time) OVER (ORDER BY epoch(delivery_hour) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 2 MINUTE AS cutoff
        FROM sales
    )
),
latest_commits AS (
    SELECT consumer_group, kafka_topic, kafka_partition, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, kafka_topic, kafka_partition ORDER BY committed_at DESC, next_offset
    ) = 1
),
priced AS (
    SELECT
        event_id, order_id, customer_id, product_id, quantity, cents AS unit_price,
        TRY_CAST(quantity * CAST(cents AS DECIMAL(26, 2)) AS DECIMAL(14, 2)) AS line_total, status, city, event_time
    FROM (
        SELECT *, TRY_CAST(round(CAST(unit_price AS DECIMAL(20, 4)), 2) AS DECIMAL(12, 2)) AS cents
        FROM pending_order_events
    )
)
