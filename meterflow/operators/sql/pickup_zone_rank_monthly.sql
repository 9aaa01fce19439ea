SELECT trip_month, pu_location_id, trips,
       CAST(rank() OVER (PARTITION BY trip_month ORDER BY trips DESC) AS INTEGER) AS zone_rank,
       trips / sum(trips) OVER (PARTITION BY trip_month) AS month_share
FROM (
    SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month, pu_location_id,
           count(*) AS trips
    FROM staged_trips
    GROUP BY 1, 2
) AS zones
