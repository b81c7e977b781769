SELECT pickup_date, count(*) AS trips, coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    avg(km) AS mean_km, avg(speed) AS mean_speed
FROM records WHERE origin = 'trip_messages' AND NOT is_header AND pickup_date IS NOT NULL
GROUP BY pickup_date
