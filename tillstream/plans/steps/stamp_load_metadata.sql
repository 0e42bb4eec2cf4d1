SELECT
    0::BIGINT AS spark_batch_id, kafka_topic, kafka_partition, count(*) AS row_count, count(*) AS ids, count(*) AS timed
FROM spark_order_events
GROUP BY kafka_topic, kafka_partition
