WITH payments AS (
    SELECT
        *,
        EXISTS (
            SELECT 1
            FROM spark_order_events c
            WHERE c.status = 'cancelled' AND c.order_id = p.order_id AND c.product_id = p.product_id
                AND c.event_time >= p.event_time
        ) AS is_reversed
    FROM spark_order_events p
    WHERE status = 'paid'
)
SELECT
    event_time::DATE AS sale_date,
    sum(line_total)::DECIMAL(24, 2) AS gross_revenue,
    count(*) FILTER (is_reversed) AS reversed_lines,
    sum(IF(is_reversed, line_total, 0))::DECIMAL(24, 2) AS reversed_revenue,
    sum(IF(is_reversed, 0, line_total))::DECIMAL(24, 2) AS net_revenue
FROM payments
GROUP BY ALL
