WITH marked AS (
    SELECT sender, msg_timestamp,
        msg_timestamp > lag(msg_timestamp) OVER (PARTITION BY sender ORDER BY msg_timestamp)
            + INTERVAL 60 MINUTE AS after_pause
    FROM text_records WHERE origin = 'trip_messages' AND sender IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sender ORDER BY msg_timestamp) AS session
    FROM marked
)
SELECT sender, min(msg_timestamp) AS first_message, max(msg_timestamp) AS last_message,
    count(*) AS messages
FROM numbered GROUP BY sender, session
