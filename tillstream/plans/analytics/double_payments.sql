SELECT
    event_id,
    lag(event_id) OVER alike AS previous_event_id,
    order_id,
    product_id,
    line_total,
    event_time,
    epoch_us(event_time) - epoch_us(lag(event_time) OVER alike) AS gap_micros
FROM raw_order_events
WHERE status = 'paid'
WINDOW alike AS (
    PARTITION BY order_id, customer_id, product_id, quantity, line_total, city ORDER BY event_time, event_id
)
QUALIFY gap_micros <= 120000000
