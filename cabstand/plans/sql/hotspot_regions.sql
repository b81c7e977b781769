WITH RECURSIVE dense AS (
    SELECT floor(pickup_longitude * 500)::INTEGER AS x, floor(pickup_latitude * 500)::INTEGER AS y,
        count(*) AS pickups
    FROM records WHERE origin = 'labeled_trips' AND valid_pickup
    GROUP BY 1, 2 QUALIFY pickups >= 2 AND pickups * 2000 >= sum(pickups) OVER ()
), touching AS (
    SELECT [a.x, a.y] AS square, [b.x, b.y] AS other
    FROM dense a JOIN dense b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
), linked AS (
    SELECT square, other FROM touching
    UNION
    SELECT linked.square, touching.other FROM linked JOIN touching ON linked.other = touching.square
)
SELECT x AS grid_x, y AS grid_y, pickups, corner[1] AS region_x, corner[2] AS region_y,
    count(*) OVER (PARTITION BY corner) AS region_squares,
    (sum(pickups) OVER (PARTITION BY corner))::BIGINT AS region_pickups
FROM dense JOIN (SELECT square, min(other) AS corner FROM linked GROUP BY square) ON square = [x, y]
