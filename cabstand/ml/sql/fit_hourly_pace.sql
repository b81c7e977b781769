SELECT pickup_dayofweek, pickup_hour, trips,
    CASE WHEN has_line THEN intercept END AS base_seconds,
    CASE WHEN has_line THEN slope END AS seconds_per_km,
    CASE WHEN has_line THEN explained END AS r_squared
FROM (
    SELECT pickup_dayofweek, pickup_hour, count(*) AS trips,
        count(DISTINCT km) >= 3 AND count(DISTINCT trip_duration) >= 2 AS has_line,
        regr_intercept(trip_duration, km) AS intercept, regr_slope(trip_duration, km) AS slope,
        regr_r2(trip_duration, km) AS explained
    FROM records
    WHERE origin = 'labeled_trips' AND pickup_datetime IS NOT NULL AND valid_route
        AND trip_duration BETWEEN 60 AND 10800 AND km <= 100
    GROUP BY ALL
)
