-- The customers and their figures, without their segment.
SELECT
    customer_id,
    count(DISTINCT order_id) AS orders_count,
    sum(line_total)::DECIMAL(24, 2) AS revenue,
    greatest(((SELECT epoch_us(max(loaded_at)) FROM spark_order_events) - epoch_us(max(event_time))) // 86400000000, 0)
        AS idle_days
FROM spark_order_events
WHERE status = 'paid'
GROUP BY customer_id
