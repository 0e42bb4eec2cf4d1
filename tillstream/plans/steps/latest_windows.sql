SELECT
    row_number() OVER (ORDER BY window_start DESC)::INTEGER AS recency,
    window_start,
    window_end,
    count(DISTINCT order_id) AS orders_count,
    sum(quantity)::BIGINT AS items_count,
    sum(line_total)::DECIMAL(18, 2) AS revenue
FROM sales
GROUP BY window_start, window_end
QUALIFY recency <= 10
