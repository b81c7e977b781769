WITH streamed AS (
    SELECT id, count(*) AS topic_rows,
        last([epoch(pickup_datetime), passenger_count, trip_duration]::VARCHAR
            ORDER BY msg_timestamp, msg_partition, msg_offset) AS story
    FROM records WHERE origin = 'trip_messages' AND is_complete GROUP BY id
), archived AS (
    SELECT trim(id, ' ') AS id, count(*) AS archive_rows,
        list([epoch(pickup_datetime), passenger_count, trip_duration]::VARCHAR) AS stories
    FROM records WHERE origin = 'labeled_trips' AND trim(id, ' ') <> '' GROUP BY 1
)
SELECT id, coalesce(topic_rows, 0) AS topic_rows, coalesce(archive_rows, 0) AS archive_rows,
    CASE WHEN stories IS NULL THEN 'only_topic' WHEN story IS NULL THEN 'only_archive'
        WHEN list_contains(stories, story) THEN 'agree' ELSE 'differ' END AS status
FROM streamed FULL JOIN archived USING (id)
