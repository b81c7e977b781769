WITH RECURSIVE points AS (
    SELECT pickup_longitude AS x, pickup_latitude AS y, count(*) AS n FROM labeled_trips
    WHERE pickup_longitude BETWEEN -69.4 AND -67.4 AND pickup_latitude BETWEEN 36.6 AND 38.6 GROUP BY ALL
), centres(pass, zone_no, cx, cy, pickups) AS (
    SELECT 0, row_number() OVER (ORDER BY sum(n) DESC, floor(x * 100), floor(y * 100)) AS zone_no,
        sum(x * n) / sum(n), sum(y * n) / sum(n), 0::BIGINT
    FROM points GROUP BY floor(x * 100), floor(y * 100) QUALIFY zone_no <= 12
    UNION ALL
    SELECT pass + 1, zone_no, coalesce(sum(x * n) / sum(n), cx), coalesce(sum(y * n) / sum(n), cy),
        coalesce(sum(n), 0)
    FROM centres LEFT JOIN (
        SELECT x, y, n, arg_min(zone_no, ((0.8 * (x - cx)) ** 2 + (y - cy) ** 2, zone_no)) AS zone_no
        FROM points JOIN centres ON pass < 15 GROUP BY x, y, n
    ) USING (zone_no)
    WHERE pass < 15 GROUP BY pass, zone_no, cx, cy
)
SELECT zone_no::INTEGER AS zone_no, cx AS centre_longitude, cy AS centre_latitude, pickups
FROM centres WHERE pass = 15
