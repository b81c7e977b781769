SELECT replace(origin, '_trips', '') AS source, replace(replace(id, 'i', ''), 'd', '') AS id,
    vendor_id, passenger_count, pickup_month, pickup_dayofweek, pickup_hour, haversine_distance_km,
    trip_duration AS label,
    has_features AND (origin = 'unlabeled_trips' OR trip_duration IS NOT NULL) AS usable
FROM records WHERE origin IN ('labeled_trips', 'unlabeled_trips')
