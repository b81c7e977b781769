WITH fields AS (
    SELECT doc_no, unnest(['id', 'flag', 'weekday', 'month']) AS field_name,
        unnest([id, store_and_fwd_flag, pickup_dayofweek_tr, pickup_month_tr]) AS content
    FROM (SELECT *, row_number() OVER () AS doc_no FROM records WHERE origin = 'labeled_trips')
), tokens AS (
    SELECT doc_no, field_name,
        translate(lower(unnest(regexp_extract_all(content, '[\p{L}\p{Nd}]+'))), 'çğıöşü', 'cgiosu') AS token
    FROM fields
), grams AS (
    SELECT doc_no, field_name,
        unnest([left(token, n) FOR n IN range(2, 21) IF n <= length(token)]) AS gram
    FROM tokens
)
SELECT field_name, gram, count(DISTINCT doc_no) AS docs FROM grams GROUP BY field_name, gram
