SELECT replace(replace(id, 'i', ''), 'd', '') AS id,
    vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    store_and_fwd_flag, trip_duration,
    pickup_year, pickup_month, pickup_dayofweek, pickup_hour, pickup_dayofweek_tr, pickup_month_tr,
    year(dropoff_datetime)::INTEGER AS dropoff_year, month(dropoff_datetime)::INTEGER AS dropoff_month,
    dayofweek(dropoff_datetime)::INTEGER + 1 AS dropoff_dayofweek,
    hour(dropoff_datetime)::INTEGER AS dropoff_hour,
    weekday_names[dropoff_dayofweek] AS dropoff_dayofweek_tr,
    month_names[dropoff_month] AS dropoff_month_tr, haversine_distance_km
FROM records WHERE origin = 'labeled_trips'
