WITH judged AS (
    SELECT
        *,
        coalesce(
            regexp_full_match(lower(event_id), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
            AND status IS NOT NULL AND event_time IS NOT NULL
            AND quantity > 0 AND unit_price >= 0 AND line_total >= 0,
            false
        ) AS is_storable,
        event_id IS NOT NULL AND event_time IS NOT NULL AND quantity > 0 AND line_total >= 0 AND status = 'paid'
            AS is_sale
    FROM priced
)
SELECT
    count(*) AS messages,
    count(*) FILTER (NOT is_storable) AS rejected,
    count(DISTINCT lower(event_id)) FILTER (is_storable) AS raw_rows,
    count(DISTINCT lower(event_id)) FILTER (is_storable) AS log_rows,
    count(DISTINCT date_trunc('minute', event_time)) FILTER (is_sale) AS mart_windows,
    coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS mart_items,
    coalesce(sum(line_total) FILTER (is_sale), 0)::DECIMAL(24, 2) AS mart_revenue
FROM judged
