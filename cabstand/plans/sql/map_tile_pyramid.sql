WITH points AS (
    SELECT true AS is_pickup, pickup_longitude AS lon, pickup_latitude AS lat
    FROM records WHERE origin = 'labeled_trips' AND valid_pickup
    UNION ALL
    SELECT false, dropoff_longitude, dropoff_latitude
    FROM records WHERE origin = 'labeled_trips' AND valid_dropoff
)
SELECT zoom, least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1)::INTEGER AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INTEGER AS tile_y,
    count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
FROM (SELECT *, unnest(range(6, 17))::INTEGER AS zoom FROM points WHERE abs(lat) <= 85.05)
GROUP BY ALL
