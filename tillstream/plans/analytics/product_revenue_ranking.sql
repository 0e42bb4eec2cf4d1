SELECT
    *,
    row_number() OVER ranking AS revenue_rank,
    (sum(revenue) OVER ranking)::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM (
    SELECT product_id, count(DISTINCT order_id) AS orders_count, sum(quantity)::BIGINT AS items_count,
        sum(line_total)::DECIMAL(24, 2) AS revenue
    FROM spark_order_events
    WHERE status = 'paid'
    GROUP BY product_id
)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
