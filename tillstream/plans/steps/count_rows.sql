SELECT 'raw_order_events' AS table_name, count(*) AS row_count FROM raw_order_events
UNION ALL
SELECT 'spark_order_events', count(*) FROM spark_order_events
UNION ALL
SELECT 'minute_sales_agg', count(*) FROM minute_sales_agg
