WITH files AS (
    SELECT file_name, arg_min(is_header, line_no) AS has_header, arg_min(f, line_no) AS first_fields,
        count(*) FILTER (is_header) AS headers,
        count(*) FILTER (NOT is_header AND NOT is_blank) AS records,
        count(*) FILTER (NOT is_header AND NOT is_blank AND width <> 11) AS wrong_width
    FROM text_records WHERE origin = 'trip_file_lines' GROUP BY file_name
), named AS (
    SELECT *, [lower(trim(name, ' ')) FOR name IN first_fields IF trim(name, ' ') <> ''] AS found,
        ['id', 'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count',
            'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude',
            'store_and_fwd_flag', 'trip_duration'] AS declared
    FROM files
)
SELECT file_name,
    CASE WHEN NOT has_header THEN 'no_header' WHEN found = declared THEN 'ok'
        WHEN list_sort(found) = list_sort(declared) THEN 'reordered' ELSE 'different' END AS status,
    CASE WHEN has_header
        THEN coalesce(array_to_string([n FOR n IN declared IF NOT list_contains(found, n)], ','), '')
    END AS missing_names,
    CASE WHEN has_header
        THEN coalesce(array_to_string([n FOR n IN found IF NOT list_contains(declared, n)], ','), '')
    END AS extra_names,
    headers - has_header::INTEGER AS later_headers, records, wrong_width
FROM named
