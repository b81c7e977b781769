WITH lags AS (
    SELECT msg_partition, unnest([0, 10, 60, 600, 3600, 86400, 604800]) AS allowance_seconds,
        epoch_us(max(msg_timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset))
            - epoch_us(msg_timestamp) AS lag_micros
    FROM trip_messages
)
SELECT msg_partition, allowance_seconds, count(*) AS messages,
    count(*) FILTER (lag_micros > allowance_seconds * 1000000::BIGINT) AS late_messages,
    late_messages / messages AS late_share
FROM lags GROUP BY msg_partition, allowance_seconds
