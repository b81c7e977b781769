SELECT from_x AS cell_x, from_y AS cell_y, pickup_date, count(*) AS trips,
    coalesce(sum(trips) OVER (
        PARTITION BY from_x, from_y ORDER BY pickup_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS week_before
FROM records WHERE origin = 'trip_messages' AND pickup_date IS NOT NULL AND valid_pickup
GROUP BY from_x, from_y, pickup_date QUALIFY trips >= 3 AND 7 * trips > 3 * week_before
