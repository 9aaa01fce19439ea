SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, total_amount,
       list_sort(list_filter([
           CASE WHEN do_location_id IS NULL THEN 'do_location_id' END,
           CASE WHEN pu_location_id IS NULL THEN 'pu_location_id' END,
           CASE WHEN extra IS NULL THEN 'extra' END,
           CASE WHEN fare_amount IS NULL THEN 'fare_amount' END,
           CASE WHEN improvement_surcharge IS NULL THEN 'improvement_surcharge' END,
           CASE WHEN mta_tax IS NULL THEN 'mta_tax' END,
           CASE WHEN payment_type IS NULL THEN 'payment_type' END,
           CASE WHEN tip_amount IS NULL THEN 'tip_amount' END,
           CASE WHEN tolls_amount IS NULL THEN 'tolls_amount' END,
           CASE WHEN total_amount IS NULL THEN 'total_amount' END,
           CASE WHEN tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime' END,
           CASE WHEN tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime' END,
           CASE WHEN trip_distance IS NULL THEN 'trip_distance' END,
           CASE WHEN vendor_id IS NULL THEN 'vendor_id' END,
           CASE WHEN trip_duration IS NULL THEN 'trip_duration' END,
           CASE WHEN trip_speed IS NULL THEN 'trip_speed' END], lambda x: x IS NOT NULL)) AS failed_columns
FROM staged_trips
WHERE do_location_id IS NULL OR pu_location_id IS NULL OR extra IS NULL OR fare_amount IS NULL
   OR improvement_surcharge IS NULL OR mta_tax IS NULL OR payment_type IS NULL OR tip_amount IS NULL
   OR tolls_amount IS NULL OR total_amount IS NULL OR tpep_dropoff_datetime IS NULL
   OR tpep_pickup_datetime IS NULL OR trip_distance IS NULL OR vendor_id IS NULL
   OR trip_duration IS NULL OR trip_speed IS NULL
