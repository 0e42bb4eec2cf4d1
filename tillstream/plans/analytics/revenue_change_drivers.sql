WITH daily AS (
    SELECT
        CAST(event_time AS DATE) AS sale_date, product_id,
        sum(quantity) AS q, CAST(sum(line_total) * 100 AS HUGEINT) AS r
    FROM spark_order_events
    WHERE status = 'paid'
    GROUP BY ALL
),
compared AS (
    SELECT sale_date, r, r0, sign(q - q0) * ((2 * abs(q - q0) * r0 + q0) // (2 * q0)) AS volume
    FROM daily
    FULL JOIN (SELECT sale_date + 7 AS sale_date, product_id, q AS q0, r AS r0 FROM daily) USING (sale_date, product_id)
),
cents AS (
    SELECT
        sale_date,
        sum(r) AS revenue,
        sum(r0) AS week_before_revenue,
        sum(volume) AS volume_effect,
        sum(r - r0 - volume) AS price_effect,
        sum(r) FILTER (r0 IS NULL) AS new_revenue,
        sum(r0) FILTER (r IS NULL) AS lapsed_revenue
    FROM compared
    GROUP BY ALL
    HAVING count(r) > 0
)
SELECT sale_date, CAST(CAST(coalesce(COLUMNS(* EXCLUDE sale_date), 0) AS DECIMAL(30)) * 0.01 AS DECIMAL(24, 2))
FROM cents
