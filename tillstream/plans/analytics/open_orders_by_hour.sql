WITH progress AS (
    SELECT DISTINCT
        order_id,
        event_time,
        max(list_position(['created', 'paid', 'shipped', 'delivered', 'cancelled'], status))
            OVER (PARTITION BY order_id ORDER BY event_time) AS furthest
    FROM raw_order_events
),
moves AS (
    SELECT event_time, unnest([furthest, earlier]) AS stage, unnest([true, false]) AS arrives
    FROM (SELECT *, lag(furthest) OVER (PARTITION BY order_id ORDER BY event_time) AS earlier FROM progress)
    WHERE furthest IS DISTINCT FROM earlier
),
hours AS (
    SELECT
        ['payment', 'shipping', 'delivery'][stage] AS waiting_for,
        date_trunc('hour', event_time) AS hour_start,
        count(*) FILTER (arrives) AS arrived,
        count(*) FILTER (NOT arrives) AS departed
    FROM moves
    WHERE stage <= 3
    GROUP BY ALL
)
SELECT *, sum(arrived - departed) OVER (PARTITION BY waiting_for ORDER BY hour_start)::BIGINT AS open_orders
FROM hours
