WITH orders AS (
    SELECT
        order_id,
        min(event_time) FILTER (status = 'created') AS created_at,
        max(event_time) FILTER (status = 'paid') AS last_paid_at,
        (sum(line_total) FILTER (status = 'created'))::DECIMAL(24, 2) AS ordered_amount,
        (sum(line_total) FILTER (status = 'paid'))::DECIMAL(24, 2) AS paid_amount
    FROM raw_order_events
    GROUP BY order_id
    HAVING NOT bool_or(status = 'cancelled')
)
SELECT *, IF(paid_amount > ordered_amount, 'overpaid', 'underpaid') AS verdict
FROM orders
WHERE paid_amount != ordered_amount
