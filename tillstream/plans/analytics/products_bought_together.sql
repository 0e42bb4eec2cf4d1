WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM (SELECT DISTINCT order_id, product_id FROM spark_order_events WHERE status = 'paid')
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_orders,
        a.product_orders AS a_orders, b.product_orders AS b_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, both_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a_orders::DOUBLE * b_orders) AS lift
FROM pairs
WHERE both_orders >= 3
