SELECT trim(id, ' ') AS id, count(*) AS copies,
    count(DISTINCT row(vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
        pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
        store_and_fwd_flag, trip_duration)) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [vendor_id]) > 1 THEN 'vendor_id' END,
        CASE WHEN count(DISTINCT [pickup_datetime]) > 1 THEN 'pickup_datetime' END,
        CASE WHEN count(DISTINCT [dropoff_datetime]) > 1 THEN 'dropoff_datetime' END,
        CASE WHEN count(DISTINCT [passenger_count]) > 1 THEN 'passenger_count' END,
        CASE WHEN count(DISTINCT [pickup_longitude]) > 1 THEN 'pickup_longitude' END,
        CASE WHEN count(DISTINCT [pickup_latitude]) > 1 THEN 'pickup_latitude' END,
        CASE WHEN count(DISTINCT [dropoff_longitude]) > 1 THEN 'dropoff_longitude' END,
        CASE WHEN count(DISTINCT [dropoff_latitude]) > 1 THEN 'dropoff_latitude' END,
        CASE WHEN count(DISTINCT [store_and_fwd_flag]) > 1 THEN 'store_and_fwd_flag' END,
        CASE WHEN count(DISTINCT [trip_duration]) > 1 THEN 'trip_duration' END
    ) AS differing_fields
FROM labeled_trips WHERE trim(id, ' ') <> '' GROUP BY 1 HAVING count(*) > 1
