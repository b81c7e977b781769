-- In out_value the distance has the fewest digits that read back as the same float.
SELECT msg_partition, msg_offset, vendor_id, passenger_count, pickup_month, pickup_dayofweek, pickup_hour,
    live_km AS haversine_distance_km, live_prediction AS prediction,
    CASE WHEN live_prediction > 700 THEN 'trip-dur-gt700' ELSE 'trip-dur-lt700' END AS topic,
    concat_ws(',', pickup_month, pickup_dayofweek, pickup_hour, vendor_id,
        [spelled::DOUBLE FOR spelled IN [printf('%.*g', digits, live_km::DOUBLE) FOR digits IN range(1, 10)]
            IF spelled::FLOAT = live_km][1],
        live_prediction) AS out_value
FROM scored_records WHERE origin = 'request_messages' AND live_km IS NOT NULL AND live_prediction <> 700
