SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month,
       vendor_id,
       count(*) AS trips,
       count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') AS held_trips,
       count(*) FILTER (WHERE coalesce(upper(trim(store_and_fwd_flag)), '') NOT IN ('Y', 'N')) AS unknown_flag_trips
FROM staged_trips
GROUP BY 1, 2
