SELECT origin AS source_table, msg_partition,
    lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing,
    lag(msg_timestamp) OVER in_order AS time_before, msg_timestamp AS time_after
FROM text_records WHERE origin IN ('trip_messages', 'request_messages')
WINDOW in_order AS (PARTITION BY origin, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
