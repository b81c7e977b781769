WITH ends AS (
    SELECT from_x AS cell_x, from_y AS cell_y, pickup_hour AS hour_of_day, true AS is_pickup
    FROM records WHERE origin = 'labeled_trips' AND valid_pickup
    UNION ALL
    SELECT to_x, to_y, hour(dropoff_datetime)::INTEGER, false
    FROM records WHERE origin = 'labeled_trips' AND valid_dropoff
)
SELECT cell_x, cell_y, hour_of_day,
    count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
    dropoffs - pickups AS balance,
    (sum(balance) OVER (PARTITION BY cell_x, cell_y ORDER BY hour_of_day))::BIGINT AS running_balance
FROM ends WHERE hour_of_day IS NOT NULL GROUP BY cell_x, cell_y, hour_of_day
