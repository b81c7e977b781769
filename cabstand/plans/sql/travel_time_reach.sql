WITH RECURSIVE used AS (
    SELECT [from_x, from_y] AS source, [to_x, to_y] AS target, trip_duration FROM records
    WHERE origin = 'labeled_trips' AND valid_route AND trip_duration >= 60
), roads AS (
    SELECT source, target, list_sort(list(trip_duration))[(count(*) + 1) // 2] AS seconds
    FROM used WHERE source <> target GROUP BY source, target HAVING count(*) >= 2
), best(pass, cell, seconds, links) AS (
    (SELECT 0, source, 0::BIGINT, 0 FROM used GROUP BY source ORDER BY count(*) DESC, source LIMIT 1)
    UNION ALL
    SELECT pass + 1, cell, min(seconds), arg_min(links, (seconds, links)) AS fewest
    FROM (
        SELECT * FROM best
        UNION ALL
        SELECT pass, target, best.seconds + roads.seconds, links + 1 FROM best JOIN roads ON cell = source
    )
    GROUP BY pass, cell QUALIFY max(fewest) OVER () = pass + 1
)
SELECT cell[1] AS cell_x, cell[2] AS cell_y, seconds AS travel_seconds, links
FROM best QUALIFY pass = max(pass) OVER ()
