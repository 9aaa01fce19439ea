SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
       count(*) AS trips,
       CAST(quantile_cont(trip_speed, 0.5) AS DOUBLE) AS median_speed,
       max(trip_speed) AS max_speed
FROM staged_trips
WHERE trip_speed IS NOT NULL
GROUP BY 1
