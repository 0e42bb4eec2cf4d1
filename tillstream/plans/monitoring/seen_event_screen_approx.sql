-- maybe_stored is exact here; the filter also lets a few absent ids through.
SELECT
    event_id,
    count(DISTINCT (kafka_topic, kafka_partition, kafka_offset)) AS positions,
    event_id IN (SELECT event_id FROM raw_order_events) AS maybe_stored
FROM storable
GROUP BY event_id
