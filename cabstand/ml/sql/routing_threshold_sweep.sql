SELECT threshold::INTEGER AS threshold,
    count(*) FILTER (prediction > threshold AND trip_duration > threshold) AS long_right,
    count(*) FILTER (prediction > threshold AND trip_duration <= threshold) AS long_wrong,
    count(*) FILTER (prediction < threshold AND trip_duration <= threshold) AS short_right,
    count(*) FILTER (prediction < threshold AND trip_duration > threshold) AS short_wrong,
    count(*) FILTER (prediction = threshold) AS unrouted,
    (long_right + short_right) / nullif(count(prediction) - unrouted, 0) AS accuracy
FROM range(300, 1501, 100) thresholds(threshold)
LEFT JOIN scored_records ON origin = 'labeled_trips' AND trip_duration IS NOT NULL
GROUP BY threshold
