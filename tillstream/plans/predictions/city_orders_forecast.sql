-- The rows to forecast, with the previous day's count as the forecast to beat.
WITH paid AS (
    SELECT *, test_day::DATE - event_time::DATE AS days_back
    FROM (SELECT *, date_trunc('day', max(received_at) OVER ()) - INTERVAL 24 HOUR AS test_day FROM raw_order_events)
    WHERE status = 'paid'
),
wanted AS (
    SELECT city, test_day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT city, test_day FROM paid WHERE days_back BETWEEN 1 AND 28)
)
SELECT
    wanted.city,
    hour_start,
    count(DISTINCT order_id) FILTER (days_back = 0) AS actual,
    count(DISTINCT order_id) FILTER (days_back = 1) AS forecast
FROM wanted LEFT JOIN paid ON paid.city IS NOT DISTINCT FROM wanted.city AND hour(event_time) = hour(hour_start)
GROUP BY ALL
