SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(earlier) AS window_start,
    from_x AS cell_x, from_y AS cell_y, count(*) AS requests,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM (
    SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM records
    WHERE origin = 'request_messages' AND pickup_datetime IS NOT NULL AND valid_pickup
)
GROUP BY ALL
