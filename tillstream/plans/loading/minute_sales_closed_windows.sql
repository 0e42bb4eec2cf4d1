SELECT
    window_start,
    window_end,
    count(DISTINCT order_id) AS orders_count,
    sum(quantity)::BIGINT AS items_count,
    sum(line_total)::DECIMAL(18, 2) AS revenue
FROM delivered_sales
WHERE NOT is_dropped AND window_end <= (SELECT max(event_time) FROM sales) - INTERVAL 2 MINUTE
GROUP BY ALL
