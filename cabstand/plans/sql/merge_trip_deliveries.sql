WITH target AS (
    SELECT * REPLACE (trim(id, ' ') AS id) FROM records WHERE origin = 'labeled_trips'
), winners AS (
    SELECT * REPLACE (trim(id, ' ') AS id) FROM records WHERE origin = 'trip_file_lines' AND is_complete
    QUALIFY row_number() OVER (PARTITION BY trim(id, ' ') ORDER BY file_name DESC, line_no DESC) = 1
), merged AS (
    SELECT *, 'kept' AS outcome FROM target ANTI JOIN winners USING (id)
    UNION ALL
    SELECT *, CASE WHEN id IN (SELECT id FROM target) THEN 'updated' ELSE 'inserted' END FROM winners
)
SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    store_and_fwd_flag, trip_duration, outcome
FROM merged
