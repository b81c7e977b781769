-- Typed records with the derived values that several reports use.
WITH measured AS (
    SELECT *,
        [sin((radians(p[4]) - radians(p[2])) / 2) ** 2
            + cos(radians(p[2])) * cos(radians(p[4])) * sin((radians(p[3]) - radians(p[1])) / 2) ** 2
            FOR p IN [exact, [try_cast(c AS FLOAT)::DOUBLE FOR c IN exact]]] AS haversines,
        [2 * 6371 * asin(CASE WHEN h > 1 THEN 1 ELSE sqrt(abs(h)) END) FOR h IN haversines] AS arcs
    FROM (
        SELECT *, [pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude] AS exact
        FROM typed_records
    )
)
SELECT * EXCLUDE (exact, haversines, arcs),
    arcs[1] AS km, arcs[1]::FLOAT AS haversine_distance_km, arcs[2]::FLOAT AS live_km,
    1000 * km / nullif(trip_duration, 0) AS speed,
    1000 * haversine_distance_km::DOUBLE / nullif(trip_duration, 0) AS travel_speed,
    pickup_datetime::DATE AS pickup_date,
    year(pickup_datetime)::INTEGER AS pickup_year,
    month(pickup_datetime)::INTEGER AS pickup_month,
    dayofweek(pickup_datetime)::INTEGER + 1 AS pickup_dayofweek,
    hour(pickup_datetime)::INTEGER AS pickup_hour,
    string_split('Pazar Pazartesi Salı Çarşamba Perşembe Cuma Cumartesi', ' ') AS weekday_names,
    string_split('Ocak Subat Mart Nisan Mayis Haziran Temmuz Agustos Eylul Ekim Kasim Aralik', ' ')
        AS month_names,
    weekday_names[pickup_dayofweek] AS pickup_dayofweek_tr,
    month_names[pickup_month] AS pickup_month_tr,
    coalesce(abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90
        AND (pickup_longitude <> 0 OR pickup_latitude <> 0), false) AS valid_pickup,
    coalesce(abs(dropoff_longitude) <= 180 AND abs(dropoff_latitude) <= 90
        AND (dropoff_longitude <> 0 OR dropoff_latitude <> 0), false) AS valid_dropoff,
    valid_pickup AND valid_dropoff AS valid_route,
    try_cast(floor(pickup_longitude * 100) AS INTEGER) AS from_x,
    try_cast(floor(pickup_latitude * 100) AS INTEGER) AS from_y,
    try_cast(floor(dropoff_longitude * 100) AS INTEGER) AS to_x,
    try_cast(floor(dropoff_latitude * 100) AS INTEGER) AS to_y,
    vendor_id IS NOT NULL AND passenger_count IS NOT NULL AND pickup_datetime IS NOT NULL
        AND km IS NOT NULL AS has_features,
    NOT is_header AND width = 11 AND trim(id, ' ') <> '' AS is_complete
FROM measured
