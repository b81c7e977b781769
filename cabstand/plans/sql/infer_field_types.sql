WITH cells AS (
    SELECT file_name, nullif(trim(unnest(f), ' '), '') AS v,
        unnest(['id', 'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count',
            'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude',
            'store_and_fwd_flag', 'trip_duration']) AS field_name
    FROM text_records WHERE origin = 'trip_file_lines' AND NOT is_header AND width = 11
), tested AS (
    SELECT *, regexp_replace(v, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare,
        regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
        regexp_full_match(v, '[+-]?\d+') AS is_whole,
        regexp_full_match(v, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND v >= '0001'
            AND try_cast(v AS TIMESTAMP) IS NOT NULL AS is_time
    FROM cells
)
SELECT file_name, field_name, count(v) AS value_count,
    CASE value_count
        WHEN 0 THEN 'string'
        WHEN count(try_cast(v AS INTEGER)) FILTER (is_whole) THEN 'int'
        WHEN count(try_cast(v AS BIGINT)) FILTER (is_whole) THEN 'bigint'
        WHEN count(v) FILTER (is_number AND v = bare OR v IN ('NaN', 'Infinity', '-Infinity')) THEN 'double'
        WHEN count(v) FILTER (is_time) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(v) FILTER (CASE
        WHEN field_name IN ('id', 'store_and_fwd_flag') THEN false
        WHEN field_name LIKE '%datetime' THEN NOT is_time
        WHEN field_name LIKE '%itude' THEN (is_number AND isfinite(try_cast(bare AS DOUBLE))) IS NOT TRUE
        ELSE try_cast(regexp_extract(bare, '^([+-]?\d+)(\.\d*)?$', 1) AS INTEGER) IS NULL
    END) AS unreadable
FROM tested GROUP BY file_name, field_name
