-- The shipments to predict, with the training median as the prediction to beat.
WITH shipments AS (
    SELECT order_id, shipped_at, cutoff,
        min(event_time) FILTER (status = 'delivered' AND event_time >= shipped_at) AS delivered_at,
        (epoch_us(delivered_at) - epoch_us(shipped_at)) // 1000000 AS actual_seconds
    FROM (
        SELECT *, min(event_time) FILTER (status = 'shipped') OVER (PARTITION BY order_id) AS shipped_at,
            max(received_at) OVER () - INTERVAL 168 HOUR AS cutoff
        FROM raw_order_events
    )
    GROUP BY order_id, shipped_at, cutoff
)
SELECT order_id, shipped_at, actual_seconds,
    (SELECT median(actual_seconds) FROM shipments WHERE delivered_at < cutoff) AS predicted_seconds
FROM shipments
WHERE shipped_at >= cutoff
