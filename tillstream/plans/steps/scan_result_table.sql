SELECT * FROM spark_order_events
