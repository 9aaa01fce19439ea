WITH redelivered AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, TIMESTAMP '2025-07-01 02:07:13' AS _ETL_EXTRACT_DT
    FROM landed_trips WHERE source_file LIKE '%/yellow_tripdata_2025-05.parquet'
),
src AS ({staged:redelivered}),
tgt AS (SELECT * FROM staged_trips),
versions AS (SELECT DISTINCT * FROM src),
clear AS (SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime FROM versions GROUP BY ALL HAVING count(*) = 1)

SELECT t.* FROM tgt AS t WHERE NOT EXISTS (SELECT 1 FROM clear AS c WHERE c.vendor_id = t.vendor_id AND c.tpep_pickup_datetime = t.tpep_pickup_datetime AND c.tpep_dropoff_datetime = t.tpep_dropoff_datetime)
UNION ALL
SELECT v.* FROM versions AS v JOIN clear AS c ON v.vendor_id = c.vendor_id AND v.tpep_pickup_datetime = c.tpep_pickup_datetime AND v.tpep_dropoff_datetime = c.tpep_dropoff_datetime JOIN tgt AS t ON v.vendor_id = t.vendor_id AND v.tpep_pickup_datetime = t.tpep_pickup_datetime AND v.tpep_dropoff_datetime = t.tpep_dropoff_datetime
UNION ALL
SELECT s.* FROM src AS s WHERE NOT EXISTS (SELECT 1 FROM tgt AS t WHERE s.vendor_id = t.vendor_id AND s.tpep_pickup_datetime = t.tpep_pickup_datetime AND s.tpep_dropoff_datetime = t.tpep_dropoff_datetime)
