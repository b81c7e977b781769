SELECT count(*) AS row_count, count(DISTINCT [id]) AS distinct_ids,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    count(*) - count(pickup_datetime) AS unreadable_pickups
FROM records WHERE origin = 'labeled_trips'
