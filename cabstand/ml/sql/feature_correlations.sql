WITH usable AS (
    SELECT row_number() OVER () AS trip, [vendor_id, passenger_count, pickup_month, pickup_dayofweek,
        pickup_hour, haversine_distance_km::DOUBLE, trip_duration] AS vector
    FROM records WHERE origin = 'labeled_trips' AND has_features AND trip_duration IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY slot ORDER BY v) + (count(*) OVER (PARTITION BY slot, v) - 1) / 2 AS r
    FROM (SELECT trip, unnest(range(7)) AS slot, unnest(vector) AS v FROM usable)
), variables AS (
    SELECT unnest(range(7)) AS slot, unnest(['vendor_id', 'passenger_count', 'pickup_month',
        'pickup_dayofweek', 'pickup_hour', 'haversine_distance_km', 'trip_duration']) AS name
)
SELECT x.name AS first_variable, y.name AS second_variable, count(a.trip) AS rows_used,
    nullif(corr(a.v, b.v), 'nan') AS pearson, nullif(corr(a.r, b.r), 'nan') AS spearman
FROM variables x JOIN variables y ON x.slot < y.slot
LEFT JOIN ranked a ON a.slot = x.slot
LEFT JOIN ranked b ON b.slot = y.slot AND b.trip = a.trip
GROUP BY x.name, y.name
