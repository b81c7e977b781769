-- The records that have all features, with the saved model's prediction for their coordinates as
-- given (prediction) and as rounded to float (live_prediction).
WITH RECURSIVE featured AS (
    SELECT *, [vendor_id, passenger_count, pickup_month, pickup_dayofweek, pickup_hour]::DOUBLE[] AS head,
        list_append(head, haversine_distance_km) AS vector, list_append(head, live_km) AS live_vector
    FROM records WHERE has_features
), vectors AS (
    SELECT vector FROM featured UNION SELECT live_vector FROM featured
), walk AS (
    SELECT vector, unnest((SELECT list(node_id) FROM forest_nodes WHERE node_depth = 0)) AS node_id
    FROM vectors
    UNION ALL
    SELECT vector, CASE WHEN vector[feature_no + 1] / divisor <= threshold THEN left_id ELSE right_id END
    FROM walk JOIN forest_nodes USING (node_id) JOIN feature_scales USING (feature_no)
    WHERE NOT is_leaf
), predictions AS (
    SELECT vector, sum(node_value) / count(*) AS seconds
    FROM walk JOIN forest_nodes USING (node_id) WHERE is_leaf GROUP BY vector
)
SELECT featured.*, given.seconds AS prediction, live.seconds AS live_prediction
FROM featured
JOIN predictions given ON given.vector = featured.vector
JOIN predictions live ON live.vector = featured.live_vector
