SELECT pickup_month_tr AS month_name, pickup_dayofweek_tr AS weekday_name, count(*) AS trips,
    sum(haversine_distance_km::DOUBLE) AS total_km, max(haversine_distance_km) AS longest_km
FROM records WHERE origin = 'labeled_trips' GROUP BY ALL
