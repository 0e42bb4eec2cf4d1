-- orders_count is exact here; the stream estimates it.
WITH kept AS (SELECT * FROM delivered_sales WHERE NOT is_dropped)
SELECT
    changed.delivery_hour,
    window_start,
    window_end,
    count(DISTINCT order_id) AS orders_count,
    sum(quantity)::BIGINT AS items_count,
    sum(line_total)::DECIMAL(18, 2) AS revenue
FROM (SELECT DISTINCT delivery_hour, window_start FROM kept) changed
JOIN kept USING (window_start)
WHERE kept.delivery_hour <= changed.delivery_hour
GROUP BY ALL
