WITH batches AS (
    SELECT *, dense_rank() OVER (ORDER BY regexp_extract(source_file, '(\d{4}-\d{2})[^/]*$', 1), source_file) AS k
    FROM ({include:landed_rows}) AS l
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, _ETL_EXTRACT_DT FROM raw_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, TIMESTAMP '2025-07-01 02:07:13' + (k - 1) * INTERVAL 1 HOUR AS _ETL_EXTRACT_DT
FROM batches AS s
WHERE s.VendorID IS NULL OR s.tpep_pickup_datetime IS NULL OR s.tpep_dropoff_datetime IS NULL
   OR (NOT EXISTS (SELECT 1 FROM raw_trips AS r WHERE r.VendorID = s.VendorID AND r.tpep_pickup_datetime = s.tpep_pickup_datetime AND r.tpep_dropoff_datetime = s.tpep_dropoff_datetime)
       AND NOT EXISTS (SELECT 1 FROM batches AS r WHERE r.VendorID = s.VendorID AND r.tpep_pickup_datetime = s.tpep_pickup_datetime AND r.tpep_dropoff_datetime = s.tpep_dropoff_datetime AND r.k < s.k))
