SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date,
       count(*) AS total_trips,
       avg(trip_distance) AS avg_trip_distance,
       sum(total_amount) AS total_revenue
FROM staged_trips
GROUP BY 1
ORDER BY 1
