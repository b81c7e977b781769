SELECT decode(msg_key) AS msg_key, decode(msg_value) AS msg_value, topic, msg_partition, msg_offset,
    make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp
FROM trip_messages
