WITH named AS (
    SELECT origin, msg_partition, msg_offset, msg_timestamp, id FROM records WHERE NOT is_header AND id <> ''
)
SELECT r.msg_partition, r.msg_offset, r.id, r.msg_timestamp AS requested_at,
    min(t.msg_timestamp) AS finished_at, count(t.id) AS finish_messages
FROM named r LEFT JOIN named t ON t.origin = 'trip_messages' AND t.id = r.id
    AND t.msg_timestamp BETWEEN r.msg_timestamp AND r.msg_timestamp + INTERVAL 6 HOUR
WHERE r.origin = 'request_messages' GROUP BY ALL
