SELECT customer_id, order_id, paid_at, count(*) OVER recent AS recent_orders, min(paid_at) OVER recent AS burst_start
FROM (SELECT customer_id, order_id, min(event_time) AS paid_at FROM storable WHERE status = 'paid' GROUP BY ALL)
WINDOW recent AS (PARTITION BY customer_id ORDER BY epoch_us(paid_at) RANGE 600000000 PRECEDING)
QUALIFY recent_orders >= 3
