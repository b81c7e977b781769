WITH standing AS (
    SELECT * FROM records WHERE origin = 'trip_messages' AND is_complete
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY (msg_timestamp, msg_partition, msg_offset) DESC) = 1
)
SELECT pickup_date, vendor_id, count(*) AS trips,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    coalesce(sum(trip_duration), 0)::BIGINT AS total_duration
FROM standing WHERE pickup_date IS NOT NULL AND vendor_id IS NOT NULL GROUP BY ALL
