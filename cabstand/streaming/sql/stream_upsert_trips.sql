SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    store_and_fwd_flag, trip_duration, msg_partition, msg_offset, msg_timestamp
FROM records WHERE origin = 'trip_messages' AND is_complete
QUALIFY row_number() OVER (PARTITION BY id ORDER BY (msg_timestamp, msg_partition, msg_offset) DESC) = 1
