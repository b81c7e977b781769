WITH RECURSIVE trips AS (
    SELECT id, [vendor_id, passenger_count, pickup_month, pickup_dayofweek, pickup_hour,
        haversine_distance_km::DOUBLE] AS vector
    FROM records WHERE origin = 'unlabeled_trips' AND has_features
), walk AS (
    SELECT vector, unnest((SELECT list(node_id) FROM forest_nodes WHERE node_depth = 0)) AS node_id,
        -1::BIGINT AS tested, 0::DOUBLE AS value_before
    FROM (SELECT DISTINCT vector FROM trips)
    UNION ALL
    SELECT vector, CASE WHEN vector[feature_no + 1] / divisor <= threshold THEN left_id ELSE right_id END,
        feature_no, node_value
    FROM walk JOIN forest_nodes USING (node_id) JOIN feature_scales USING (feature_no)
    WHERE NOT is_leaf
), credits AS (
    SELECT vector, tested,
        (node_value - value_before) / (SELECT count(*) FROM forest_nodes WHERE node_depth = 0) AS seconds
    FROM walk JOIN forest_nodes USING (node_id)
)
SELECT * EXCLUDE (vector) FROM trips JOIN (
    SELECT vector, sum(seconds) AS prediction, sum(if(tested = -1, seconds, 0)) AS base_seconds,
        sum(if(tested = 0, seconds, 0)) AS vendor_seconds, sum(if(tested = 1, seconds, 0)) AS passenger_seconds,
        sum(if(tested = 2, seconds, 0)) AS month_seconds, sum(if(tested = 3, seconds, 0)) AS weekday_seconds,
        sum(if(tested = 4, seconds, 0)) AS hour_seconds, sum(if(tested = 5, seconds, 0)) AS distance_seconds
    FROM credits GROUP BY vector
) USING (vector)
