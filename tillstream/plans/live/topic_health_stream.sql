SELECT
    date_trunc('minute', kafka_timestamp) AS minute_start,
    CASE
        WHEN NOT is_storable THEN 'invalid'
        WHEN status IN ('created', 'paid', 'shipped', 'delivered', 'cancelled') THEN status
        ELSE 'other'
    END AS category,
    count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) FILTER (event_time < kafka_timestamp - INTERVAL 2 MINUTE) AS late_messages
FROM decoded
GROUP BY ALL
