SELECT msg_partition, msg_offset,
    CASE
        WHEN is_blank THEN 'blank'
        WHEN is_header THEN 'header'
        WHEN width = 9 THEN 'unlabeled_layout'
        WHEN width <> 11 THEN 'field_count'
        WHEN id = '' THEN 'no_id'
        WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'bad_time'
        WHEN vendor_id IS NULL OR passenger_count IS NULL OR km IS NULL OR trip_duration IS NULL
            THEN 'bad_number'
        WHEN NOT valid_route THEN 'bad_point'
        WHEN trip_duration <= 0 THEN 'bad_duration'
        ELSE 'ok'
    END AS verdict
FROM records WHERE origin = 'trip_messages'
