WITH latencies AS (
    SELECT
        'raw_order_events' AS table_name,
        received_at AS loaded_at,
        epoch_us(received_at) - epoch_us(event_time) AS micros
    FROM raw_order_events
    UNION ALL
    SELECT 'spark_order_events', loaded_at, epoch_us(loaded_at) - epoch_us(event_time) FROM spark_order_events
)
SELECT
    table_name,
    date_trunc('hour', loaded_at) AS load_hour,
    count(*) AS row_count,
    list(micros ORDER BY micros)[(50 * count(*) + 99) // 100] AS p50_micros,
    list(micros ORDER BY micros)[(95 * count(*) + 99) // 100] AS p95_micros,
    list(micros ORDER BY micros)[(99 * count(*) + 99) // 100] AS p99_micros,
    count(*) FILTER (micros > 120000000) AS over_two_minutes
FROM latencies
GROUP BY ALL
