-- Every message and delivered line, with its fields as text in the order of a finished trip.
WITH messages AS (
    SELECT 'trip_messages' AS origin, * FROM trip_messages
    UNION ALL
    SELECT 'request_messages', * FROM request_messages
), split AS (
    SELECT origin, msg_partition, msg_offset,
        make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
        decode(msg_key) AS sender, decode(msg_value) AS raw,
        string_split(decode(msg_value), ',') AS fields
    FROM messages
    UNION ALL BY NAME
    SELECT 'trip_file_lines' AS origin, file_name, line_no, line_text AS raw,
        [nullif(trim(field, '"'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM trip_file_lines
), headers AS (
    SELECT file_name, arg_min(CASE WHEN contains(raw, 'vendor_id')
        THEN [list_position([lower(trim(name, ' ')) FOR name IN fields], wanted) FOR wanted IN [
            'id', 'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'pickup_longitude',
            'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude', 'store_and_fwd_flag', 'trip_duration']]
        ELSE range(1, 12) END, line_no) AS places
    FROM split WHERE origin = 'trip_file_lines' GROUP BY file_name
), by_header AS (
    -- The delivered lines once more, with their fields found by the first line of their file.
    SELECT split.* REPLACE ('lines_by_header' AS origin, [fields[place] FOR place IN places] AS fields)
    FROM split JOIN headers USING (file_name)
)
SELECT * EXCLUDE (fields), len(fields) AS width,
    coalesce(contains(raw, 'vendor_id'), false) AS is_header,
    coalesce(trim(raw, ' ') = '', true) AS is_blank,
    CASE origin WHEN 'request_messages' THEN fields[1:3] || [NULL] || fields[4:9] ELSE fields END AS f
FROM (FROM split UNION ALL FROM by_header)
