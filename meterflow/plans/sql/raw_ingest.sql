SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, _ETL_EXTRACT_DT FROM raw_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, TIMESTAMP '2025-07-01 02:07:13' AS _ETL_EXTRACT_DT
FROM ({include:landed_rows}) AS s
WHERE NOT EXISTS (SELECT 1 FROM raw_trips AS r WHERE r.VendorID = s.VendorID AND r.tpep_pickup_datetime = s.tpep_pickup_datetime AND r.tpep_dropoff_datetime = s.tpep_dropoff_datetime)
