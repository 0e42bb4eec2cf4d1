WITH numbered AS (
    SELECT
        order_id, status, event_time,
        row_number() OVER timeline AS place,
        status IS DISTINCT FROM lag(status) OVER timeline AS starts_run
    FROM (
        SELECT *, coalesce(list_position(['created', 'paid', 'shipped', 'delivered', 'cancelled'], status), 0) AS stage
        FROM raw_order_events
    )
    WINDOW timeline AS (PARTITION BY order_id ORDER BY event_time, stage, event_id)
),
runs AS (
    SELECT order_id, version, status, min(event_time) AS valid_from, count(*) AS event_count
    FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY order_id ORDER BY place) AS version FROM numbered)
    GROUP BY ALL
)
SELECT order_id, version, status, valid_from,
    lead(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS valid_to, event_count
FROM runs
