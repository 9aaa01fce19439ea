SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
       count(*) AS total_trips,
       avg(trip_distance / NULLIF(trip_duration, 0) * 60) AS avg_speed_mph,
       sum(total_amount) AS total_revenue
FROM staged_trips
GROUP BY 1
ORDER BY 1
