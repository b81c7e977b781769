SELECT msg_partition, msg_offset, id, vendor_id,
    pickup_datetime::DATE AS pickup_datetime, dropoff_datetime::DATE AS dropoff_datetime,
    passenger_count, store_and_fwd_flag, trip_duration,
    pickup_year, pickup_month, pickup_dayofweek, pickup_hour, pickup_dayofweek_tr, pickup_month_tr,
    haversine_distance_km, travel_speed,
    [pickup_longitude, pickup_latitude] AS pickup_location,
    [dropoff_longitude, dropoff_latitude] AS dropoff_location
FROM records WHERE origin = 'trip_messages' AND NOT is_header AND NOT is_blank
