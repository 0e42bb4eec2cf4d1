SELECT msg_topic AS kafka_topic, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
    msg_timestamp AS kafka_timestamp
FROM order_topic
