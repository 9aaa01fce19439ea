WITH src AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee FROM landed_trips
    WHERE source_file LIKE '%/yellow_tripdata_2025-05.parquet'
      AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
)
SELECT s.VendorID, s.tpep_pickup_datetime, s.tpep_dropoff_datetime, s.fare_amount, s.total_amount,
       (SELECT count(*) FROM raw_trips AS r WHERE r.VendorID = s.VendorID AND r.tpep_pickup_datetime = s.tpep_pickup_datetime AND r.tpep_dropoff_datetime = s.tpep_dropoff_datetime) AS raw_versions
FROM src AS s
WHERE EXISTS (SELECT 1 FROM raw_trips AS r WHERE r.VendorID = s.VendorID AND r.tpep_pickup_datetime = s.tpep_pickup_datetime AND r.tpep_dropoff_datetime = s.tpep_dropoff_datetime)
  AND NOT EXISTS (SELECT 1 FROM raw_trips AS r WHERE r.VendorID IS NOT DISTINCT FROM s.VendorID AND r.tpep_pickup_datetime IS NOT DISTINCT FROM s.tpep_pickup_datetime AND r.tpep_dropoff_datetime IS NOT DISTINCT FROM s.tpep_dropoff_datetime AND r.passenger_count IS NOT DISTINCT FROM s.passenger_count AND r.trip_distance IS NOT DISTINCT FROM s.trip_distance AND r.RatecodeID IS NOT DISTINCT FROM s.RatecodeID AND r.store_and_fwd_flag IS NOT DISTINCT FROM s.store_and_fwd_flag AND r.PULocationID IS NOT DISTINCT FROM s.PULocationID AND r.DOLocationID IS NOT DISTINCT FROM s.DOLocationID AND r.payment_type IS NOT DISTINCT FROM s.payment_type AND r.fare_amount IS NOT DISTINCT FROM s.fare_amount AND r.extra IS NOT DISTINCT FROM s.extra AND r.mta_tax IS NOT DISTINCT FROM s.mta_tax AND r.tip_amount IS NOT DISTINCT FROM s.tip_amount AND r.tolls_amount IS NOT DISTINCT FROM s.tolls_amount AND r.improvement_surcharge IS NOT DISTINCT FROM s.improvement_surcharge AND r.total_amount IS NOT DISTINCT FROM s.total_amount AND r.congestion_surcharge IS NOT DISTINCT FROM s.congestion_surcharge AND r.Airport_fee IS NOT DISTINCT FROM s.Airport_fee AND r.cbd_congestion_fee IS NOT DISTINCT FROM s.cbd_congestion_fee)
