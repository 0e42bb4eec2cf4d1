WITH staged AS (
    SELECT *, coalesce(list_position(['created', 'paid', 'shipped', 'delivered', 'cancelled'], status), 0) AS stage
    FROM (SELECT * FROM raw_order_events UNION ALL BY NAME SELECT * FROM storable)
)
SELECT
    order_id,
    last(status ORDER BY event_time, stage, status, customer_id) AS status,
    last(customer_id ORDER BY event_time, stage, status, customer_id) AS customer_id,
    min(event_time) AS first_event_time,
    max(event_time) AS last_event_time,
    min(event_time) FILTER (status = 'paid') AS paid_at
FROM staged
GROUP BY order_id
