WITH usual AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
    FROM spark_order_events
    WHERE status = 'paid'
    GROUP BY product_id
    HAVING count(*) >= 3
)
SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, event_id, product_id, unit_price, usual_price,
    IF(unit_price < usual_price, 'low', 'high') AS direction
FROM storable JOIN usual USING (product_id)
WHERE status = 'paid' AND (unit_price * 2 < usual_price OR unit_price > usual_price * 2)
