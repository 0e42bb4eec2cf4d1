-- Everything but msg_value, whose exact spelling is free.
SELECT 'order-events' AS msg_topic, order_id::VARCHAR AS msg_key, * FROM priced
