SELECT coalesce(strftime(pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month, count(*) AS trips,
    sum(trip_duration)::BIGINT AS total_duration,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM records WHERE origin = 'labeled_trips' GROUP BY 1
