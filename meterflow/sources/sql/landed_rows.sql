-- Every landed row of both layouts in the 20 raw source columns, with its file.
SELECT source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee FROM landed_trips
UNION ALL
SELECT source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee FROM (SELECT source_file, * EXCLUDE (source_file) FROM (

SELECT CAST(vendorid AS INTEGER) AS VendorID,
       CASE
        WHEN regexp_full_match(trim(TPEP_PICKUP_DATETIME), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
             AND CAST(substr(trim(TPEP_PICKUP_DATETIME), 12, 2) AS INTEGER) <= 23
             AND CAST(substr(trim(TPEP_PICKUP_DATETIME), 15, 2) AS INTEGER) <= 59
             AND CAST(substr(trim(TPEP_PICKUP_DATETIME), 18, 2) AS INTEGER) <= 59
        THEN try_strptime(substr(trim(TPEP_PICKUP_DATETIME), 1, 10) || ' ' || substr(trim(TPEP_PICKUP_DATETIME), 12, 8), '%Y-%m-%d %H:%M:%S')
             + to_microseconds(CAST(rpad(coalesce(nullif(substr(split_part(trim(TPEP_PICKUP_DATETIME), '.', 2), 1, 6), ''), '0'), 6, '0') AS BIGINT))
        WHEN regexp_full_match(trim(TPEP_PICKUP_DATETIME), '\d+') AND TRY_CAST(trim(TPEP_PICKUP_DATETIME) AS BIGINT) IS NOT NULL
        THEN make_timestamp(CASE WHEN TRY_CAST(trim(TPEP_PICKUP_DATETIME) AS BIGINT) < 31536000000 THEN TRY_CAST(trim(TPEP_PICKUP_DATETIME) AS BIGINT) * 1000000
                                 WHEN TRY_CAST(trim(TPEP_PICKUP_DATETIME) AS BIGINT) < 31536000000000 THEN TRY_CAST(trim(TPEP_PICKUP_DATETIME) AS BIGINT) * 1000
                                 WHEN TRY_CAST(trim(TPEP_PICKUP_DATETIME) AS BIGINT) < 31536000000000000 THEN TRY_CAST(trim(TPEP_PICKUP_DATETIME) AS BIGINT)
                                 ELSE TRY_CAST(trim(TPEP_PICKUP_DATETIME) AS BIGINT) // 1000 END)
    END AS tpep_pickup_datetime,
       CASE
        WHEN regexp_full_match(trim(tpep_dropoff_datetime), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
             AND CAST(substr(trim(tpep_dropoff_datetime), 12, 2) AS INTEGER) <= 23
             AND CAST(substr(trim(tpep_dropoff_datetime), 15, 2) AS INTEGER) <= 59
             AND CAST(substr(trim(tpep_dropoff_datetime), 18, 2) AS INTEGER) <= 59
        THEN try_strptime(substr(trim(tpep_dropoff_datetime), 1, 10) || ' ' || substr(trim(tpep_dropoff_datetime), 12, 8), '%Y-%m-%d %H:%M:%S')
             + to_microseconds(CAST(rpad(coalesce(nullif(substr(split_part(trim(tpep_dropoff_datetime), '.', 2), 1, 6), ''), '0'), 6, '0') AS BIGINT))
        WHEN regexp_full_match(trim(tpep_dropoff_datetime), '\d+') AND TRY_CAST(trim(tpep_dropoff_datetime) AS BIGINT) IS NOT NULL
        THEN make_timestamp(CASE WHEN TRY_CAST(trim(tpep_dropoff_datetime) AS BIGINT) < 31536000000 THEN TRY_CAST(trim(tpep_dropoff_datetime) AS BIGINT) * 1000000
                                 WHEN TRY_CAST(trim(tpep_dropoff_datetime) AS BIGINT) < 31536000000000 THEN TRY_CAST(trim(tpep_dropoff_datetime) AS BIGINT) * 1000
                                 WHEN TRY_CAST(trim(tpep_dropoff_datetime) AS BIGINT) < 31536000000000000 THEN TRY_CAST(trim(tpep_dropoff_datetime) AS BIGINT)
                                 ELSE TRY_CAST(trim(tpep_dropoff_datetime) AS BIGINT) // 1000 END)
    END AS tpep_dropoff_datetime,
       CAST(round(passenger_count) AS BIGINT) AS passenger_count,
       trip_distance,
       CAST(round(RatecodeID) AS BIGINT) AS RatecodeID,
       store_and_fwd_flag,
       CAST(PULocationID AS INTEGER) AS PULocationID,
       CAST(DOLocationID AS INTEGER) AS DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge,
       airport_fee AS Airport_fee,
       CAST(NULL AS DOUBLE) AS cbd_congestion_fee
, source_file FROM legacy_trips
))
