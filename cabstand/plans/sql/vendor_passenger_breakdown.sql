WITH labelled AS (
    SELECT coalesce(vendor_id::VARCHAR, 'unknown') AS v, coalesce(passenger_count::VARCHAR, 'unknown') AS p,
        CASE upper(trim(store_and_fwd_flag, ' ')) WHEN 'Y' THEN 'Y' WHEN 'N' THEN 'N' ELSE 'other' END AS f,
        trip_duration
    FROM labeled_trips
)
SELECT coalesce(v, 'all') AS vendor, coalesce(p, 'all') AS passengers, coalesce(f, 'all') AS flag,
    count(*) AS trips, trips / (SELECT count(*) FROM labeled_trips) AS trip_share,
    avg(trip_duration) AS mean_duration
FROM labelled GROUP BY CUBE (v, p, f) HAVING trips > 0
