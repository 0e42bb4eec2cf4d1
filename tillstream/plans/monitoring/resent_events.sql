SELECT
    event_id,
    count(DISTINCT (kafka_topic, kafka_partition, kafka_offset)) AS copies,
    count(DISTINCT (kafka_topic, kafka_partition)) AS partitions_used,
    count(DISTINCT (order_id, customer_id, product_id, quantity, unit_price, line_total, status, city, event_time))
        AS versions,
    min(kafka_timestamp) AS first_sent,
    max(kafka_timestamp) AS last_sent
FROM storable
GROUP BY event_id
HAVING copies > 1
