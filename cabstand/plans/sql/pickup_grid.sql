SELECT floor(pickup_longitude * 1000)::INTEGER AS grid_x, floor(pickup_latitude * 1000)::INTEGER AS grid_y,
    count(*) AS trips, trips / sum(trips) OVER () AS trip_share,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    avg(pickup_longitude) AS mean_longitude, avg(pickup_latitude) AS mean_latitude
FROM records WHERE origin = 'labeled_trips' AND valid_pickup GROUP BY 1, 2
