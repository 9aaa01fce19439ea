SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date,
       pu_location_id,
       count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       avg(trip_distance) AS avg_trip_distance
FROM staged_trips
GROUP BY 1, 2
