SELECT file_name, line_no, id, vendor_id, passenger_count,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    store_and_fwd_flag, trip_duration, pickup_year, pickup_month, pickup_dayofweek, pickup_hour,
    pickup_dayofweek_tr, pickup_month_tr, haversine_distance_km, travel_speed
FROM records WHERE origin = 'trip_file_lines' AND NOT is_header AND NOT is_blank
