SELECT msg_partition, msg_offset, sender AS out_key,
    pickup_datetime || ',' || pickup_year || pickup_month || ',' || pickup_dayofweek || pickup_hour
        AS out_value,
    pickup_datetime || ',' || pickup_year || ',' || pickup_month || ',' || pickup_dayofweek || ','
        || pickup_hour AS out_value_csv
FROM records WHERE origin = 'trip_messages'
