-- orders_count is exact here; the mart estimates it.
SELECT window_start, window_end, count(DISTINCT order_id) AS orders_count, count(DISTINCT order_id) AS exact_orders
FROM sales
GROUP BY ALL
