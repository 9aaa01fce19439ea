SELECT rule, rejected_rows
FROM (
    UNPIVOT (
        SELECT count(*) FILTER (WHERE NOT coalesce(fare_amount >= 0, false)) AS fare_negative,
               count(*) FILTER (WHERE NOT coalesce(total_amount >= 0, false)) AS total_negative,
               count(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false)) AS not_chronological,
               count(*) FILTER (WHERE NOT coalesce(trip_distance >= 0.1 AND trip_distance <= 100, false)) AS distance_out_of_range,
               count(*) FILTER (WHERE PULocationID IS NULL) AS pickup_location_missing,
               count(*) FILTER (WHERE DOLocationID IS NULL) AS dropoff_location_missing,
               count(*) FILTER (WHERE NOT coalesce(fare_amount >= 0 AND total_amount >= 0
                   AND tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance >= 0.1
                   AND trip_distance <= 100 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL, false)) AS any_rule
        FROM raw_trips
    ) ON COLUMNS(*) INTO NAME rule VALUE rejected_rows
) AS counts
