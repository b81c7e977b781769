WITH timed AS (
    SELECT *, date_trunc('hour', msg_timestamp) AS hour_start, hour_start + INTERVAL 70 MINUTE AS closes,
        max(msg_timestamp) FILTER (epoch(msg_timestamp) <= epoch(now()))
            OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS clock,
        coalesce(closes <= clock, false) AS is_late
    FROM records WHERE origin = 'trip_messages' AND NOT is_header AND NOT is_blank
), slowest AS (
    SELECT min(clock) AS clock FROM (SELECT max(clock) AS clock FROM timed GROUP BY msg_partition)
)
SELECT hour_start, count(*) FILTER (NOT is_late) AS trips,
    coalesce(sum(passenger_count) FILTER (NOT is_late), 0)::BIGINT AS passengers,
    coalesce(sum(trip_duration) FILTER (NOT is_late), 0)::BIGINT AS total_duration,
    coalesce(closes <= (SELECT clock FROM slowest), false) AS is_closed,
    count(*) FILTER (is_late) AS late_messages
FROM timed GROUP BY hour_start, closes
