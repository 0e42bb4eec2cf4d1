WITH checked AS (
    SELECT
        lower(event_id) AS id,
        CASE
            WHEN event_id IS NULL THEN 'event_id_not_null'
            WHEN order_id IS NULL THEN 'order_id_not_null'
            WHEN customer_id IS NULL THEN 'customer_id_not_null'
            WHEN product_id IS NULL THEN 'product_id_not_null'
            WHEN quantity IS NULL THEN 'quantity_not_null'
            WHEN unit_price IS NULL THEN 'unit_price_not_null'
            WHEN line_total IS NULL THEN 'line_total_not_null'
            WHEN status IS NULL THEN 'status_not_null'
            WHEN event_time IS NULL THEN 'event_time_not_null'
            WHEN NOT regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'event_id_uuid'
            WHEN quantity <= 0 THEN 'quantity_positive'
            WHEN unit_price < 0 THEN 'unit_price_not_negative'
        END AS broken_rule
    FROM priced
),
judged AS (
    SELECT
        broken_rule,
        CASE
            WHEN broken_rule IS NOT NULL THEN broken_rule
            WHEN id IN (SELECT event_id FROM raw_order_events) THEN 'id_stored'
            WHEN row_number() OVER (PARTITION BY id, broken_rule) = 1 THEN 'new'
            ELSE 'seen_earlier'
        END AS cause
    FROM checked
)
SELECT
    IF(broken_rule IS NOT NULL, 'invalid', IF(cause = 'new', 'inserted', 'duplicate_skipped')) AS outcome,
    cause,
    count(*) AS records
FROM judged
GROUP BY ALL
