SELECT id, vendor_id, pickup_datetime, passenger_count, trip_duration
FROM records WHERE origin = 'labeled_trips' AND trip_duration > 700
