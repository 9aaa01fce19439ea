SELECT trip_date,
       count(*) FILTER (WHERE is_new) AS new_trips,
       count(*) FILTER (WHERE NOT is_new) AS trips_before,
       coalesce(sum(total_amount) FILTER (WHERE NOT is_new), 0) AS revenue_before,
       count(*) AS trips_after,
       sum(total_amount) AS revenue_after
FROM (
    SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date, total_amount,
           coalesce(_etl_extract_dt = (SELECT max(date_trunc('second', _ETL_EXTRACT_DT)) FROM raw_trips), false) AS is_new
    FROM staged_trips
) AS tagged
GROUP BY 1
HAVING count(*) FILTER (WHERE is_new) > 0
