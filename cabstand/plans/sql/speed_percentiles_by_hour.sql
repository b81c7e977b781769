SELECT pickup_dayofweek, pickup_hour, trips,
    speeds[(trips * 10 + 99) // 100] AS speed_p10,
    speeds[(trips * 50 + 99) // 100] AS speed_p50,
    speeds[(trips * 90 + 99) // 100] AS speed_p90
FROM (
    SELECT pickup_dayofweek, pickup_hour, count(*) AS trips, list_sort(list(speed)) AS speeds FROM records
    WHERE origin = 'labeled_trips' AND pickup_datetime IS NOT NULL AND valid_route AND trip_duration > 0
    GROUP BY ALL
)
