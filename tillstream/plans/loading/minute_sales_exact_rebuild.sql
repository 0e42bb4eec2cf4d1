SELECT
    window_start,
    window_end,
    count(DISTINCT order_id) AS orders_count,
    sum(quantity)::BIGINT AS items_count,
    sum(line_total)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT *
    FROM sales
    QUALIFY row_number() OVER (PARTITION BY lower(event_id) ORDER BY kafka_topic, kafka_partition, kafka_offset) = 1
)
GROUP BY ALL
