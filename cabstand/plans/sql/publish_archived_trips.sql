-- A message cannot hold a comma within a field, nor tell empty text from null.
SELECT trim(replace(coalesce(id, ''), ',', ' '), ' ') AS id, vendor_id,
    pickup_datetime, dropoff_datetime, passenger_count,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    replace(coalesce(store_and_fwd_flag, ''), ',', ' ') AS store_and_fwd_flag, trip_duration
FROM typed_records WHERE origin = 'labeled_trips'
