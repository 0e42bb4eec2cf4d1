SELECT kafka_topic, kafka_partition, kafka_offset,
    event_id, order_id, customer_id, product_id, quantity, unit_price, line_total, status, city, event_time
FROM decoded
WHERE event_id IS NOT NULL AND quantity > 0 AND line_total >= 0 AND status = 'paid'
