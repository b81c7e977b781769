SELECT from_x, from_y,
    (row_number() OVER (PARTITION BY from_x, from_y ORDER BY count(*) DESC, to_x, to_y))::INTEGER AS place,
    to_x, to_y, count(*) AS trips, trips / sum(trips) OVER (PARTITION BY from_x, from_y) AS trip_share,
    avg(trip_duration) FILTER (trip_duration > 0) AS mean_duration
FROM records WHERE origin = 'labeled_trips' AND valid_route
GROUP BY from_x, from_y, to_x, to_y QUALIFY place <= 5
