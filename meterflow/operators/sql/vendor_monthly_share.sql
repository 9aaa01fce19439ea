SELECT trip_month, vendor_id, trips, revenue, trips / sum(trips) OVER (PARTITION BY trip_month) AS trip_share
FROM (
    SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month, vendor_id,
           count(*) AS trips, sum(total_amount) AS revenue
    FROM staged_trips
    GROUP BY 1, 2
) AS groups
