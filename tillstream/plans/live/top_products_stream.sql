SELECT
    opens AS window_start,
    row_number() OVER (PARTITION BY opens ORDER BY revenue DESC, product_id)::INTEGER AS place,
    product_id,
    items_count,
    revenue
FROM (
    SELECT
        window_start - to_minutes(minute(window_start) % 10) AS opens,
        product_id,
        sum(quantity)::BIGINT AS items_count,
        sum(line_total)::DECIMAL(18, 2) AS revenue
    FROM sales
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
