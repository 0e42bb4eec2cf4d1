WITH from_log AS (
    SELECT
        date_trunc('minute', event_time) AS window_start,
        date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
        count(DISTINCT order_id) AS orders_count,
        sum(quantity)::BIGINT AS items_count,
        sum(line_total)::DECIMAL(18, 2) AS revenue
    FROM spark_order_events
    WHERE status = 'paid'
        AND event_time >= (SELECT min(window_start) FROM minute_sales_agg)
        AND event_time < (SELECT max(window_end) FROM minute_sales_agg)
    GROUP BY ALL
)
SELECT
    window_start,
    window_end,
    coalesce(l.orders_count, 0) AS log_orders,
    coalesce(m.orders_count, 0) - coalesce(l.orders_count, 0) AS orders_diff,
    coalesce(m.items_count, 0) - coalesce(l.items_count, 0) AS items_diff,
    coalesce(m.revenue, 0)::DECIMAL(23, 2) - coalesce(l.revenue, 0) AS revenue_diff,
    CASE
        WHEN l.revenue IS NULL THEN 'mart_only'
        WHEN m.revenue IS NULL THEN 'log_only'
        WHEN l.items_count = m.items_count AND l.revenue = m.revenue THEN 'match'
        ELSE 'differs'
    END AS verdict
FROM from_log l FULL JOIN minute_sales_agg m USING (window_start, window_end)
