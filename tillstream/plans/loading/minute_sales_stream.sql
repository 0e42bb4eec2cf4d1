-- orders_count is exact here; the stream estimates it.
WITH totals AS (
    SELECT
        window_start,
        window_end,
        count(DISTINCT order_id) AS orders_count,
        sum(quantity)::BIGINT AS items_count,
        sum(line_total)::DECIMAL(18, 2) AS revenue
    FROM sales
    GROUP BY ALL
)
SELECT * FROM totals
UNION ALL
SELECT window_start, window_end, orders_count, items_count, revenue
FROM minute_sales_agg ANTI JOIN totals USING (window_start, window_end)
