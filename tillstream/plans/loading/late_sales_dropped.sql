SELECT kafka_topic, kafka_partition, kafka_offset, event_id, event_time, line_total, window_start, cutoff,
    count(*) AS copies
FROM delivered_sales
WHERE is_dropped
GROUP BY ALL
