SELECT order_id::VARCHAR AS msg_key, count(*) AS messages, 1::BIGINT AS partitions_used
FROM pending_order_events
WHERE order_id IS NOT NULL
GROUP BY order_id
