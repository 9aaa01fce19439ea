SELECT _ETL_EXTRACT_DT AS _etl_extract_dt,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE coalesce(fare_amount >= 0 AND total_amount >= 0
           AND tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance >= 0.1
           AND trip_distance <= 100 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL, false)) AS staged_rows,
       count(*) - count(*) FILTER (WHERE coalesce(fare_amount >= 0 AND total_amount >= 0
           AND tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance >= 0.1
           AND trip_distance <= 100 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL, false)) AS rejected_rows,
       min(tpep_pickup_datetime) AS min_pickup,
       max(tpep_pickup_datetime) AS max_pickup
FROM raw_trips
GROUP BY 1
