WITH created AS (
    SELECT order_id, min(event_time) AS created_at FROM storable WHERE status = 'created' GROUP BY order_id
),
matches AS (
    SELECT created.order_id, created_at, min(paid.event_time) AS paid_at
    FROM created
    LEFT JOIN (SELECT * FROM storable WHERE status = 'paid') paid
        ON paid.order_id = created.order_id AND paid.event_time BETWEEN created_at AND created_at + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN paid_at IS NOT NULL THEN 'paid'
        WHEN (SELECT max(msg_timestamp) FROM order_topic) > created_at + INTERVAL 30 MINUTE THEN 'expired'
        ELSE 'waiting'
    END AS outcome
FROM matches
