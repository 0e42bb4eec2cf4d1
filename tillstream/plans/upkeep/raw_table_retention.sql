SELECT
    CAST(received_at AS DATE) AS received_date,
    count(*) FILTER (NOT moved) AS rows_kept,
    count(*) FILTER (moved) AS rows_moved,
    count(DISTINCT order_id) FILTER (moved) AS orders_moved,
    CAST(coalesce(sum(line_total) FILTER (moved), 0) AS DECIMAL(24, 2)) AS amount_moved,
    CAST(coalesce(sum(resends) FILTER (moved), 0) AS BIGINT) AS resends_blocked
FROM (
    SELECT
        *,
        bool_or(status IN ('delivered', 'cancelled')) OVER whole_order
            AND max(received_at) OVER whole_order < max(received_at) OVER () - INTERVAL 336 HOUR AS moved
    FROM raw_order_events
    WINDOW whole_order AS (PARTITION BY order_id)
)
LEFT JOIN (
    SELECT event_id, count(DISTINCT (kafka_topic, kafka_partition, kafka_offset)) AS resends FROM storable GROUP BY ALL
) USING (event_id)
GROUP BY ALL
