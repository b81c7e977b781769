SELECT vendor_id,
    row_number() OVER (
        PARTITION BY vendor_id ORDER BY trip_duration DESC, id NULLS LAST, pickup_datetime NULLS LAST
    )::INTEGER AS place,
    id, pickup_datetime, trip_duration
FROM (
    SELECT DISTINCT vendor_id, id, pickup_datetime, trip_duration FROM records
    WHERE origin = 'labeled_trips' AND vendor_id IS NOT NULL AND trip_duration IS NOT NULL
)
QUALIFY place <= 100
