SELECT *, sum(trips) OVER (PARTITION BY km_bin ORDER BY minute_bin) / sum(trips) OVER (PARTITION BY km_bin)
    AS cumulative_share
FROM (
    SELECT least(floor(km), 30)::INTEGER AS km_bin,
        greatest(least(floor(trip_duration / 60), 120), -1)::INTEGER AS minute_bin, count(*) AS trips
    FROM records WHERE origin = 'labeled_trips' AND valid_route AND trip_duration IS NOT NULL GROUP BY ALL
)
