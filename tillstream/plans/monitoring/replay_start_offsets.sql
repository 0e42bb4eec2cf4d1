SELECT kafka_topic, kafka_partition, hour_start, min(kafka_offset) AS next_offset
FROM (SELECT DISTINCT date_trunc('hour', event_time) AS hour_start FROM sales) hours
JOIN sales ON event_time >= hour_start
GROUP BY ALL
