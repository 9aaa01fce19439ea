SELECT lower(column_name) AS column_name,
       list_sort(list_distinct(list(column_name))) AS names,
       list_sort(list_distinct(list(data_type))) AS data_types,
       count(DISTINCT source_file) AS n_files
FROM (
    SELECT f.source_file, c.column_name, c.data_type
    FROM (SELECT DISTINCT source_file FROM landed_trips) AS f,
         (VALUES ('VendorID','int'),('tpep_pickup_datetime','timestamp_ntz'),('tpep_dropoff_datetime','timestamp_ntz'),
                 ('passenger_count','bigint'),('trip_distance','double'),('RatecodeID','bigint'),
                 ('store_and_fwd_flag','string'),('PULocationID','int'),('DOLocationID','int'),('payment_type','bigint'),
                 ('fare_amount','double'),('extra','double'),('mta_tax','double'),('tip_amount','double'),
                 ('tolls_amount','double'),('improvement_surcharge','double'),('total_amount','double'),
                 ('congestion_surcharge','double'),('Airport_fee','double'),('cbd_congestion_fee','double'))
             AS c(column_name, data_type)
    UNION ALL
    SELECT f.source_file, c.column_name, c.data_type
    FROM (SELECT DISTINCT source_file FROM legacy_trips) AS f,
         (VALUES ('vendorid','bigint'),('TPEP_PICKUP_DATETIME','string'),('tpep_dropoff_datetime','string'),
                 ('passenger_count','double'),('trip_distance','double'),('RatecodeID','double'),
                 ('store_and_fwd_flag','string'),('PULocationID','bigint'),('DOLocationID','bigint'),
                 ('payment_type','bigint'),('fare_amount','double'),('extra','double'),('mta_tax','double'),
                 ('tip_amount','double'),('tolls_amount','double'),('improvement_surcharge','double'),
                 ('total_amount','double'),('congestion_surcharge','double'),('airport_fee','double'),
                 ('vendor_note','string'))
             AS c(column_name, data_type)
) AS seen
GROUP BY 1
