WITH hours AS (
    SELECT pickup_hour,
        list_sort(list(trip_duration / prediction))[(count(*) * 5 + 99) // 100] AS low,
        list_sort(list(trip_duration / prediction))[(count(*) * 95 + 99) // 100] AS high
    FROM scored_records WHERE origin = 'labeled_trips' AND trip_duration > 0 AND prediction > 0
    GROUP BY pickup_hour
)
SELECT id, pickup_hour, prediction, prediction * low AS low_seconds, prediction * high AS high_seconds
FROM scored_records LEFT JOIN hours USING (pickup_hour) WHERE origin = 'unlabeled_trips'
