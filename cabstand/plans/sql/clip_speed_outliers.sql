WITH RECURSIVE speeds AS (
    SELECT pickup_hour, speed FROM records
    WHERE origin = 'labeled_trips' AND pickup_datetime IS NOT NULL AND valid_route AND trip_duration > 0
), remaining AS (
    SELECT pickup_hour, 0 AS cuts, count(*) AS at_first, list(speed) AS kept FROM speeds GROUP BY pickup_hour
    UNION ALL
    SELECT pickup_hour, cuts + 1, at_first, [s FOR s IN kept IF abs(s - mean) <= 4 * deviation] AS narrower
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM remaining)
    WHERE deviation > 0 AND len(narrower) < len(kept)
)
SELECT pickup_hour, len(r.kept) AS kept, at_first - len(r.kept) AS removed, cuts AS rounds,
    list_avg(r.kept) AS mean_speed, list_max(r.kept) AS max_speed
FROM remaining r QUALIFY cuts = max(cuts) OVER (PARTITION BY pickup_hour)
