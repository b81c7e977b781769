WITH cells AS (
    SELECT 'labeled_trips' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM labeled_trips)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'unlabeled_trips', * FROM (SELECT COLUMNS(*)::VARCHAR FROM unlabeled_trips)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'labeled_trips' AS table_name, column_name FROM (DESCRIBE labeled_trips)
    UNION ALL
    SELECT 'unlabeled_trips', column_name FROM (DESCRIBE unlabeled_trips)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    row_count - count(cell) AS "nulls",
    count(cell) FILTER (
        column_name LIKE '%datetime' AND (cell < '0001' OR length(cell) <> 19
            OR cell IS DISTINCT FROM strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'))
        OR column_name LIKE '%itude' AND NOT isfinite(try_cast(cell AS DOUBLE))
    ) AS unreadable,
    count(cell) FILTER (column_name IN ('id', 'store_and_fwd_flag') AND trim(cell, ' ') = '') AS blanks,
    ("nulls" + unreadable + blanks) / nullif(row_count, 0) AS missing_share
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
