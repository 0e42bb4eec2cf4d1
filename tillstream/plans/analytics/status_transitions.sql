WITH steps AS (
    SELECT
        lag(status) OVER timeline AS from_status,
        status AS to_status,
        epoch_us(event_time) - epoch_us(lag(event_time) OVER timeline) AS micros
    FROM (
        SELECT *, coalesce(list_position(['created', 'paid', 'shipped', 'delivered', 'cancelled'], status), 0) AS stage
        FROM raw_order_events
    )
    WINDOW timeline AS (PARTITION BY order_id ORDER BY event_time, stage, event_id)
)
SELECT
    from_status,
    to_status,
    count(*) AS transitions,
    list(micros ORDER BY micros)[(count(*) + 1) // 2] // 1000000 AS p50_seconds
FROM steps
WHERE from_status != to_status
GROUP BY from_status, to_status
