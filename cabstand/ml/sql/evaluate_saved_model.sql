SELECT dimension, segment, count(miss) AS trips,
    sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS bias
FROM (
    SELECT unnest(['vendor_id', 'pickup_dayofweek', 'pickup_hour', 'all']) AS dimension,
        unnest([vendor_id, pickup_dayofweek, pickup_hour, 0]) AS segment, prediction - trip_duration AS miss
    FROM scored_records WHERE origin = 'labeled_trips' AND trip_duration IS NOT NULL
    UNION ALL SELECT 'all', 0, NULL
)
GROUP BY dimension, segment
