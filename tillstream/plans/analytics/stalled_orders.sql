SELECT
    order_id,
    IF(bool_or(status = 'shipped'), 'delivery', 'shipping') AS waiting_for,
    min(event_time) FILTER (status = 'paid') AS paid_at,
    max(event_time) AS last_event_time,
    (sum(line_total) FILTER (status = 'paid'))::DECIMAL(24, 2) AS paid_amount
FROM raw_order_events
WHERE event_time <= (SELECT max(received_at) FROM raw_order_events)
GROUP BY order_id
HAVING paid_at IS NOT NULL
    AND NOT bool_or(status IN ('delivered', 'cancelled'))
    AND last_event_time < (SELECT max(received_at) FROM raw_order_events) - INTERVAL 24 HOUR
