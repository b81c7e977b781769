WITH verdicts AS (
    SELECT
        date_diff('second', pickup_datetime, dropoff_datetime) <> trip_duration AS duration_mismatch,
        trip_duration <= 0 AS duration_not_positive,
        trip_duration > 21600 AS duration_too_long,
        passenger_count <= 0 AS no_passengers,
        CASE WHEN km IS NOT NULL THEN NOT valid_route END AS invalid_point,
        CASE WHEN km IS NOT NULL
            THEN pickup_longitude = dropoff_longitude AND pickup_latitude = dropoff_latitude
        END AS same_point,
        CASE WHEN valid_route AND trip_duration > 0 THEN speed > 55 END AS too_fast
    FROM records WHERE origin = 'labeled_trips'
), tallies AS (
    SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), false))] FROM verdicts
)
SELECT rule_name, tally[1] AS checked, tally[2] AS failed, failed / nullif(checked, 0) AS failed_share
FROM tallies UNPIVOT (tally FOR rule_name IN (COLUMNS(*)))
