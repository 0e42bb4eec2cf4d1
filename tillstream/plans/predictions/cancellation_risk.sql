-- The orders to score, without their risk.
SELECT order_id, min(event_time) FILTER (status = 'created') AS created_at, bool_or(status = 'cancelled') AS cancelled
FROM raw_order_events
GROUP BY order_id
HAVING created_at >= (SELECT max(received_at) FROM raw_order_events) - INTERVAL 168 HOUR
