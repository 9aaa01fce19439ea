SELECT pickup_month, column_name, failures
FROM (
    UNPIVOT (
        SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
               count(*) FILTER (WHERE do_location_id IS NULL) AS do_location_id,
               count(*) FILTER (WHERE pu_location_id IS NULL) AS pu_location_id,
               count(*) FILTER (WHERE extra IS NULL) AS extra,
               count(*) FILTER (WHERE fare_amount IS NULL) AS fare_amount,
               count(*) FILTER (WHERE improvement_surcharge IS NULL) AS improvement_surcharge,
               count(*) FILTER (WHERE mta_tax IS NULL) AS mta_tax,
               count(*) FILTER (WHERE payment_type IS NULL) AS payment_type,
               count(*) FILTER (WHERE tip_amount IS NULL) AS tip_amount,
               count(*) FILTER (WHERE tolls_amount IS NULL) AS tolls_amount,
               count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
               count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS tpep_dropoff_datetime,
               count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS tpep_pickup_datetime,
               count(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
               count(*) FILTER (WHERE vendor_id IS NULL) AS vendor_id,
               count(*) FILTER (WHERE trip_duration IS NULL) AS trip_duration,
               count(*) FILTER (WHERE trip_speed IS NULL) AS trip_speed
        FROM staged_trips
        GROUP BY 1
    ) ON COLUMNS(* EXCLUDE (pickup_month)) INTO NAME column_name VALUE failures
) AS report
