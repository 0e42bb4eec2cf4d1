SELECT 'raw_order_events' AS table_name, count(*) AS row_count, min(event_time) AS first_time,
    max(event_time) AS last_time, max(received_at) AS last_loaded
FROM raw_order_events
UNION ALL
SELECT 'spark_order_events', count(*), min(event_time), max(event_time), max(loaded_at) FROM spark_order_events
UNION ALL
SELECT 'minute_sales_agg', count(*), min(window_start), max(window_start), max(loaded_at) FROM minute_sales_agg
