WITH documents AS (
    SELECT pickup_datetime,
        concat_ws(' ', id, store_and_fwd_flag, pickup_dayofweek_tr, pickup_month_tr) AS content,
        [translate(lower(t), 'çğıöşü', 'cgiosu') FOR t IN regexp_extract_all(content, '[\p{L}\p{Nd}]+')]
            AS tokens
    FROM records WHERE origin = 'labeled_trips'
), searches AS (
    SELECT search_text, string_split(translate(lower(search_text), 'çğıöşü', 'cgiosu'), ' ') AS wanted
    FROM unnest(['cum', 'CARS ara', 'salı', 'paz id1', 'şubat per', 'kopru', 'hayir', 'zzz']) s(search_text)
)
SELECT search_text, count(content) AS hits, max(pickup_datetime) AS last_pickup
FROM searches LEFT JOIN documents
    ON list_bool_and([len([t FOR t IN tokens IF starts_with(t, w)]) > 0 FOR w IN wanted])
GROUP BY search_text
