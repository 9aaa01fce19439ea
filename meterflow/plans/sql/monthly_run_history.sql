WITH loaded AS ({include:raw_catch_up_by_month}),
staged_rows AS ({staged:loaded}),
runs AS (
    SELECT source_file, TIMESTAMP '2025-07-01 02:07:13' + (row_number() OVER (ORDER BY month, source_file) - 1) * INTERVAL 1 HOUR AS load_stamp, month
    FROM (SELECT DISTINCT source_file, regexp_extract(source_file, '(\d{4}-\d{2})[^/]*$', 1) AS month FROM ({include:landed_rows}) AS l)
),
missing AS (
    SELECT load_stamp, column_name FROM (
        SELECT runs.load_stamp,
               unnest([do_location_id IS NULL, pu_location_id IS NULL, extra IS NULL, fare_amount IS NULL, improvement_surcharge IS NULL, mta_tax IS NULL,
                       payment_type IS NULL, tip_amount IS NULL, tolls_amount IS NULL, total_amount IS NULL, tpep_dropoff_datetime IS NULL,
                       tpep_pickup_datetime IS NULL, trip_distance IS NULL, vendor_id IS NULL, trip_duration IS NULL, trip_speed IS NULL]) AS gone,
               unnest(['do_location_id', 'pu_location_id', 'extra', 'fare_amount', 'improvement_surcharge', 'mta_tax', 'payment_type', 'tip_amount', 'tolls_amount',
                       'total_amount', 'tpep_dropoff_datetime', 'tpep_pickup_datetime', 'trip_distance', 'vendor_id', 'trip_duration', 'trip_speed']) AS column_name
        FROM runs JOIN staged_rows AS s ON s._etl_extract_dt IS NULL OR s._etl_extract_dt <= runs.load_stamp
    ) WHERE gone GROUP BY ALL
)
SELECT CAST(month || '-01' AS DATE) AS file_month, load_stamp,
       (SELECT count(*) FROM loaded WHERE _ETL_EXTRACT_DT = load_stamp) AS appended_rows,
       (SELECT count(*) FROM staged_rows WHERE _etl_extract_dt = load_stamp) AS staged_rows,
       coalesce((SELECT list(column_name ORDER BY column_name) FROM missing WHERE missing.load_stamp = runs.load_stamp), []) AS failed_columns,
       CASE WHEN EXISTS (SELECT 1 FROM missing WHERE missing.load_stamp = runs.load_stamp) THEN 'failed' ELSE 'success' END AS status
FROM runs
