SELECT DISTINCT
    kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, event_id, status, event_time,
    epoch_us(event_time) - epoch_us(kafka_timestamp) AS lead_micros,
    is_sale AND event_time >= date_trunc('minute', kafka_timestamp) + INTERVAL 3 MINUTE AS endangers_mart
FROM decoded
WHERE event_time > kafka_timestamp
