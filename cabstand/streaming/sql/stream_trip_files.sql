SELECT file_name, count(*) AS records, min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup, sum(trip_duration)::BIGINT AS total_duration
FROM records WHERE origin = 'trip_file_lines' AND NOT is_header AND NOT is_blank GROUP BY file_name
