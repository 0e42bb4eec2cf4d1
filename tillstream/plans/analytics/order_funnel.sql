WITH created AS (
    SELECT order_id, min(event_time) AS reached_at FROM raw_order_events WHERE status = 'created' GROUP BY order_id
),
paid AS (
    SELECT order_id, min(event_time) AS reached_at
    FROM raw_order_events JOIN created USING (order_id)
    WHERE status = 'paid' AND event_time >= created.reached_at
    GROUP BY order_id
),
shipped AS (
    SELECT order_id, min(event_time) AS reached_at
    FROM raw_order_events JOIN paid USING (order_id)
    WHERE status = 'shipped' AND event_time >= paid.reached_at
    GROUP BY order_id
),
delivered AS (
    SELECT order_id, min(event_time) AS reached_at
    FROM raw_order_events JOIN shipped USING (order_id)
    WHERE status = 'delivered' AND event_time >= shipped.reached_at
    GROUP BY order_id
),
cancelled AS (
    SELECT order_id, min(event_time) AS reached_at
    FROM raw_order_events JOIN created USING (order_id)
    WHERE status = 'cancelled' AND event_time >= created.reached_at
    GROUP BY order_id
)
SELECT
    created.reached_at::DATE AS created_date,
    count(*) AS created,
    count(paid.reached_at) AS paid,
    count(shipped.reached_at) AS shipped,
    count(delivered.reached_at) AS delivered,
    count(cancelled.reached_at) AS cancelled
FROM created
LEFT JOIN paid USING (order_id)
LEFT JOIN shipped USING (order_id)
LEFT JOIN delivered USING (order_id)
LEFT JOIN cancelled USING (order_id)
GROUP BY created_date
