WITH routed AS (
    SELECT origin, id, [from_x, from_y, to_x, to_y] AS route, pickup_hour, trip_duration
    FROM records WHERE valid_route AND pickup_datetime IS NOT NULL
), medians AS (
    SELECT route, pickup_hour, {
        basis: CASE grouping(route, pickup_hour) WHEN 0 THEN 'route_hour' WHEN 1 THEN 'route' ELSE 'all' END,
        history_trips: count(*),
        eta_seconds: list_sort(list(trip_duration))[(count(*) + 1) // 2]
    } AS estimate
    FROM routed WHERE origin = 'labeled_trips' AND trip_duration > 0
    GROUP BY ROLLUP (route, pickup_hour) HAVING count(*) >= 5 OR route IS NULL
)
SELECT id, unnest(coalesce(hourly.estimate, daily.estimate, overall.estimate))
FROM routed
LEFT JOIN medians hourly ON hourly.route = routed.route AND hourly.pickup_hour = routed.pickup_hour
LEFT JOIN medians daily ON daily.route = routed.route AND daily.pickup_hour IS NULL
LEFT JOIN medians overall ON overall.route IS NULL
WHERE origin = 'unlabeled_trips'
