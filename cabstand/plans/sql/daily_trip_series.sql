WITH counts AS (
    SELECT vendor_id, pickup_date, count(*) AS n FROM records
    WHERE origin = 'labeled_trips' AND vendor_id IS NOT NULL AND pickup_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT vendor_id,
        unnest((SELECT generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY) FROM counts))::DATE
            AS pickup_date
    FROM (SELECT DISTINCT vendor_id FROM counts)
)
SELECT vendor_id, pickup_date, coalesce(n, 0) AS trips,
    avg(trips) OVER (series ROWS 6 PRECEDING) AS mean_7_days,
    trips - lag(trips, 7) OVER series AS week_change, (sum(trips) OVER series)::BIGINT AS running_trips
FROM calendar LEFT JOIN counts USING (vendor_id, pickup_date)
WINDOW series AS (PARTITION BY vendor_id ORDER BY pickup_date)
