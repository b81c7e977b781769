WITH history AS (
    SELECT epoch(pickup_datetime) + trip_duration AS ended, from_x, from_y, speed FROM records
    WHERE origin = 'labeled_trips' AND pickup_datetime IS NOT NULL AND valid_route AND trip_duration > 0
), trips AS (
    SELECT row_number() OVER () AS row_no, replace(origin, '_trips', '') AS source, id, pickup_datetime,
        epoch(pickup_datetime) AS picked_up, from_x AS x, from_y AS y
    FROM records
    WHERE origin IN ('labeled_trips', 'unlabeled_trips') AND pickup_datetime IS NOT NULL AND valid_pickup
)
SELECT source, id, pickup_datetime, count(ended) AS city_trips, avg(speed) AS city_speed,
    count(ended) FILTER (from_x = x AND from_y = y) AS cell_trips,
    avg(speed) FILTER (from_x = x AND from_y = y) AS cell_speed
FROM trips LEFT JOIN history ON ended < picked_up AND ended >= picked_up - 3600
GROUP BY row_no, source, id, pickup_datetime
