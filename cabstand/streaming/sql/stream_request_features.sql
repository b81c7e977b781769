SELECT msg_partition, msg_offset, id, vendor_id, passenger_count,
    pickup_month, pickup_dayofweek, pickup_hour, live_km AS haversine_distance_km,
    CASE
        WHEN vendor_id IS NULL THEN 'vendor_id'
        WHEN passenger_count IS NULL THEN 'passenger_count'
        WHEN pickup_month IS NULL THEN 'pickup_month'
        WHEN live_km IS NULL THEN 'haversine_distance_km'
    END AS first_missing
FROM records WHERE origin = 'request_messages' AND NOT is_header AND NOT is_blank
