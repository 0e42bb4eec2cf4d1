WITH from_log AS (
    SELECT
        date_trunc('minute', event_time) AS window_start,
        date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
        count(DISTINCT order_id) AS orders_count,
        sum(quantity)::BIGINT AS items_count,
        sum(line_total)::DECIMAL(18, 2) AS revenue
    FROM spark_order_events
    WHERE status = 'paid'
    GROUP BY ALL
)
SELECT
    window_start,
    window_end,
    coalesce(l.orders_count, m.orders_count) AS orders_count,
    coalesce(l.items_count, m.items_count) AS items_count,
    coalesce(l.revenue, m.revenue) AS revenue,
    CASE
        WHEN m.revenue IS NULL THEN 'inserted'
        WHEN l.revenue IS NULL THEN 'kept'
        WHEN l.orders_count = m.orders_count AND l.items_count = m.items_count AND l.revenue = m.revenue
            THEN 'unchanged'
        ELSE 'replaced'
    END AS merge_action
FROM from_log l FULL JOIN minute_sales_agg m USING (window_start, window_end)
