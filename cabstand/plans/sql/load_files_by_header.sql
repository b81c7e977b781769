SELECT file_name, line_no, id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    store_and_fwd_flag, trip_duration
FROM records WHERE origin = 'lines_by_header' AND NOT is_header AND NOT is_blank
