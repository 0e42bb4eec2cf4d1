SELECT
    order_id::VARCHAR AS msg_key,
    row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS key_sequence,
    event_id, order_id, customer_id, product_id, quantity, unit_price, line_total, status, city, event_time
FROM raw_order_events
