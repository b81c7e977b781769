WITH features AS (
    SELECT origin, id, vendor_id, passenger_count, pickup_month, pickup_dayofweek, pickup_hour,
        haversine_distance_km::DOUBLE AS distance
    FROM records WHERE origin IN ('labeled_trips', 'unlabeled_trips') AND has_features
)
SELECT id, coalesce(
    COLUMNS('.*_.*|distance')
        / nullif(stddev_samp(CASE origin WHEN 'labeled_trips' THEN COLUMNS('.*_.*|distance') END) OVER (), 0),
    0) AS "\0_scaled"
FROM features QUALIFY origin = 'unlabeled_trips'
