WITH pickups AS (
    SELECT trip_duration, 1000 * 2 * 6371 * asin(least(1, sqrt(
        sin((radians(pickup_latitude) - radians(37.6135)) / 2) ** 2
        + cos(radians(37.6135)) * cos(radians(pickup_latitude))
            * sin((radians(pickup_longitude) - radians(-68.4145)) / 2) ** 2))) AS metres
    FROM records WHERE origin = 'labeled_trips' AND valid_pickup
), rings AS (
    SELECT from_metres, coalesce(lead(from_metres) OVER (ORDER BY from_metres), 'inf'::DOUBLE) AS to_metres
    FROM unnest([0, 100, 500, 1000, 2000, 5000, 10000]) starts(from_metres)
)
SELECT from_metres, count(metres) AS trips, (sum(trips) OVER (ORDER BY from_metres))::BIGINT AS trips_within,
    avg(trip_duration) FILTER (trip_duration > 0) AS mean_duration
FROM rings LEFT JOIN pickups ON metres >= from_metres AND metres < to_metres GROUP BY from_metres
