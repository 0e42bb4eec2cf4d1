SELECT
    loaded_at::DATE AS load_date,
    spark_batch_id,
    count(*) AS rows_written,
    count(DISTINCT (kafka_topic, kafka_partition)) AS partitions_read,
    min(kafka_timestamp) AS first_sent,
    max(kafka_timestamp) AS last_sent,
    max(loaded_at) AS finished_at
FROM spark_order_events
GROUP BY ALL
