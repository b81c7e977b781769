WITH spans AS (
    SELECT pickup_datetime AS began, pickup_datetime + to_seconds(trip_duration) AS ended FROM records
    WHERE origin = 'labeled_trips' AND pickup_datetime IS NOT NULL AND trip_duration > 0
), pieces AS (
    SELECT hour_start, greatest(began, hour_start) AS began, least(ended, hour_start + INTERVAL 1 HOUR) AS ended
    FROM (SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS hour_start FROM spans)
), loads AS (
    SELECT hour_start, sum(step) OVER (PARTITION BY hour_start ORDER BY moment) AS under_way
    FROM (SELECT hour_start, unnest([began, ended]) AS moment, unnest([1, -1]) AS step FROM pieces)
)
SELECT hour_start, count(*) AS trips, sum(date_diff('second', began, ended))::BIGINT AS busy_seconds, peak_trips
FROM pieces JOIN (SELECT hour_start, max(under_way)::BIGINT AS peak_trips FROM loads GROUP BY 1) USING (hour_start)
GROUP BY hour_start, peak_trips
