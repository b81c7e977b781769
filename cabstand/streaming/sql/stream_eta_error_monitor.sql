WITH first_requests AS (
    SELECT id, pickup_date, live_prediction AS predicted FROM scored_records
    WHERE origin = 'request_messages' AND id <> '' AND live_km IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
), last_finishes AS (
    SELECT id, trip_duration AS actual FROM records
    WHERE origin = 'trip_messages' AND width = 11 AND trip_duration IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY (msg_timestamp, msg_partition, msg_offset) DESC) = 1
)
SELECT pickup_date, count(*) AS trips,
    sqrt(avg((predicted - actual) ** 2)) AS rmse, avg(abs(predicted - actual)) AS mae,
    count(*) FILTER (least(predicted, actual) < 700 AND greatest(predicted, actual) > 700) AS misrouted
FROM first_requests JOIN last_finishes USING (id) GROUP BY pickup_date
