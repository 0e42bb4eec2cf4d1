SELECT
    *,
    max(event_time) OVER (
        PARTITION BY kafka_topic, kafka_partition, order_id
        ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
FROM (SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, event_id, order_id, status, event_time FROM storable)
QUALIFY event_time < newest_before
