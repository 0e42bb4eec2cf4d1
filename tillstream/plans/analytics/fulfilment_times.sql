WITH milestones AS (
    SELECT
        first(city ORDER BY event_time, event_id) AS city,
        epoch_us(min(event_time) FILTER (status = 'created')) AS created,
        epoch_us(min(event_time) FILTER (status = 'paid')) AS paid,
        epoch_us(min(event_time) FILTER (status = 'shipped')) AS shipped,
        epoch_us(min(event_time) FILTER (status = 'delivered')) AS delivered
    FROM raw_order_events
    GROUP BY order_id
),
legs AS (
    SELECT city, unnest(['payment', 'shipping', 'delivery']) AS leg,
        unnest([paid - created, shipped - paid, delivered - shipped]) AS micros
    FROM milestones
)
SELECT
    city,
    leg,
    count(*) AS order_count,
    list(micros ORDER BY micros)[(50 * count(*) + 99) // 100] // 1000000 AS p50_seconds,
    list(micros ORDER BY micros)[(90 * count(*) + 99) // 100] // 1000000 AS p90_seconds
FROM legs
WHERE micros >= 0
GROUP BY city, leg
