-- The two estimates are exact here.
SELECT
    CASE grouping(day_start, hour_start) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'total' END AS grain,
    coalesce(hour_start, day_start) AS period_start,
    count(*) AS paid_lines,
    count(DISTINCT order_id) AS orders_estimate,
    count(DISTINCT customer_id) AS customers_estimate
FROM (
    SELECT *, date_trunc('day', event_time) AS day_start, date_trunc('hour', event_time) AS hour_start
    FROM spark_order_events
    WHERE status = 'paid'
)
GROUP BY ROLLUP (day_start, hour_start)
