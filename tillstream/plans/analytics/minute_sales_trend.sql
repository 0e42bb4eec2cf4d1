WITH minutes AS (
    SELECT date_trunc('minute', event_time) AS at_minute, sum(line_total) AS amount
    FROM spark_order_events
    WHERE status = 'paid'
    GROUP BY ALL
),
series AS (
    SELECT midnight, midnight + to_minutes(unnest(range(1440))) AS window_start
    FROM (SELECT DISTINCT date_trunc('day', at_minute) AS midnight FROM minutes)
),
recent AS (
    SELECT window_start, sum(amount) AS amount
    FROM (SELECT at_minute + to_minutes(unnest(range(15))) AS window_start, amount FROM minutes)
    GROUP BY window_start
)
SELECT
    window_start,
    coalesce(own.amount, 0)::DECIMAL(24, 2) AS revenue,
    coalesce(recent.amount, 0)::DECIMAL(24, 2) AS trailing_revenue,
    coalesce(sum(own.amount) OVER (PARTITION BY midnight ORDER BY window_start), 0)::DECIMAL(24, 2) AS day_revenue,
    coalesce(earlier.amount, 0)::DECIMAL(24, 2) AS week_before_revenue
FROM series
LEFT JOIN recent USING (window_start)
LEFT JOIN minutes own ON own.at_minute = window_start
LEFT JOIN minutes earlier ON earlier.at_minute = window_start - INTERVAL 168 HOUR
