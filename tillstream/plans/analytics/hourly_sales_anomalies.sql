WITH counts AS (
    SELECT date_trunc('hour', event_time) AS at_hour, count(DISTINCT order_id) AS paid_orders
    FROM spark_order_events
    WHERE status = 'paid'
    GROUP BY ALL
),
hours AS (
    SELECT hour_start, unnest(range(15)) AS days_back
    FROM (
        SELECT min(loaded_at) AS first_load, max(loaded_at) AS last_load,
            unnest(range(date_trunc('hour', min(loaded_at)), max(loaded_at), INTERVAL 1 HOUR)) AS hour_start
        FROM spark_order_events
    )
    WHERE hour_start >= first_load + INTERVAL 336 HOUR AND hour_start + INTERVAL 1 HOUR <= last_load
),
sums AS (
    SELECT
        hour_start,
        coalesce(max(paid_orders) FILTER (days_back = 0), 0) AS orders_count,
        coalesce(sum(paid_orders) FILTER (days_back > 0), 0) AS total,
        coalesce(sum(paid_orders * paid_orders) FILTER (days_back > 0), 0) AS squares
    FROM hours LEFT JOIN counts ON at_hour = hour_start - to_hours(24 * days_back)
    GROUP BY hour_start
)
SELECT
    hour_start,
    orders_count,
    total / 14 AS expected,
    sqrt(14 * squares - total * total) / 14 AS spread,
    CASE
        WHEN (14 * orders_count - total) * (14 * orders_count - total) <= 9 * (14 * squares - total * total)
            THEN 'normal'
        WHEN 14 * orders_count > total THEN 'high'
        ELSE 'low'
    END AS verdict
FROM sums
