SELECT vendor_id, count(*) AS trips,
    count(*) FILTER (abs(prediction - live_prediction) > 0.001) AS changed_predictions,
    count(*) FILTER (sign(prediction - 700) <> sign(live_prediction - 700)) AS changed_routes,
    max(abs(prediction - live_prediction)) AS max_gap_seconds,
    avg(abs(haversine_distance_km::DOUBLE - live_km::DOUBLE)) AS mean_gap_km
FROM scored_records WHERE origin = 'unlabeled_trips' AND live_km IS NOT NULL GROUP BY vendor_id
