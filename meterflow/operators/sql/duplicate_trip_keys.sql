SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       count(*) AS copies,
       count(DISTINCT row_text) AS versions,
       min(_ETL_EXTRACT_DT) AS first_stamp,
       max(_ETL_EXTRACT_DT) AS last_stamp
FROM (SELECT *, CAST(row(VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
                        RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
                        mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
                        Airport_fee, cbd_congestion_fee, _ETL_EXTRACT_DT) AS VARCHAR) AS row_text
      FROM raw_trips) AS r
WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 2
