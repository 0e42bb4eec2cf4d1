WITH days AS (
    SELECT product_id, event_time::DATE AS day, unit_price
    FROM spark_order_events
    WHERE status = 'paid'
    GROUP BY product_id, day, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY count(*) DESC, unit_price) = 1
),
changes AS (
    SELECT * FROM days QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product_id ORDER BY day)
)
SELECT product_id, unit_price, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS valid_to
FROM changes
