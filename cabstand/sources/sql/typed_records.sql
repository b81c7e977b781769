-- The rows of all five trip tables with typed fields; what is unreadable is null.
WITH readings AS (
    SELECT *,
        [try_cast(regexp_extract(v, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS INTEGER) FOR v IN f] AS whole,
        [try_cast(regexp_extract(v, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE)
            FOR v IN f] AS fractional
    FROM text_records
), numbered AS (
    SELECT * EXCLUDE (f, whole, fractional),
        CASE WHEN file_name IS NOT NULL THEN f[1] ELSE trim(f[1], ' ') END AS id,
        whole[2] AS vendor_id, f[3] AS pickup_datetime, f[4] AS dropoff_datetime,
        whole[5] AS passenger_count,
        fractional[6] AS pickup_longitude, fractional[7] AS pickup_latitude,
        fractional[8] AS dropoff_longitude, fractional[9] AS dropoff_latitude,
        f[10] AS store_and_fwd_flag, whole[11] AS trip_duration
    FROM readings
    UNION ALL BY NAME
    SELECT 'labeled_trips' AS origin, * FROM labeled_trips
    UNION ALL BY NAME
    SELECT 'unlabeled_trips' AS origin, * FROM unlabeled_trips
)
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, 'datetime|itude')),
    CASE WHEN regexp_full_match(COLUMNS('.*datetime'), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            AND COLUMNS('.*datetime') >= '0001'
        THEN try_cast(COLUMNS('.*datetime') AS TIMESTAMP) END AS "\0",
    CASE WHEN isfinite(COLUMNS('.*itude')) THEN COLUMNS('.*itude') END AS "\0"
FROM numbered
