SELECT pickup_month, pickup_dayofweek, pickup_hour, count(*) AS trips,
    avg(km) AS mean_km, avg(trip_duration) AS mean_duration, avg(speed) AS mean_speed
FROM records WHERE origin = 'labeled_trips' GROUP BY ALL
