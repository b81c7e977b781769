WITH binned AS (
    SELECT origin,
        unnest(['vendor_id', 'passenger_count', 'pickup_month', 'pickup_dayofweek', 'pickup_hour',
            'haversine_distance_km']) AS feature_name,
        unnest([vendor_id, passenger_count, pickup_month, pickup_dayofweek, pickup_hour,
            least(floor(haversine_distance_km), 30)::INTEGER]) AS bin
    FROM records WHERE origin IN ('labeled_trips', 'unlabeled_trips') AND has_features
), shares AS (
    SELECT feature_name, count(*) FILTER (origin = 'labeled_trips') AS l, count(*) - l AS u,
        (l + 1) / (sum(l) OVER feature + count(*) OVER feature) AS p,
        (u + 1) / (sum(u) OVER feature + count(*) OVER feature) AS q
    FROM binned GROUP BY feature_name, bin WINDOW feature AS (PARTITION BY feature_name)
)
SELECT feature_name, coalesce(sum(l), 0)::BIGINT AS labeled_rows, coalesce(sum(u), 0)::BIGINT AS unlabeled_rows,
    count(p)::INTEGER AS bins, coalesce(sum((q - p) * ln(q / p)), 0) AS stability_index
FROM unnest(['vendor_id', 'passenger_count', 'pickup_month', 'pickup_dayofweek', 'pickup_hour',
    'haversine_distance_km']) AS features(feature_name)
LEFT JOIN shares USING (feature_name) GROUP BY feature_name
