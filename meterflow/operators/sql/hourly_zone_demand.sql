SELECT pu_location_id,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
       count(*) AS trips,
       avg(trip_duration) AS avg_trip_duration,
       avg(fare_amount) AS avg_fare
FROM staged_trips
GROUP BY 1, 2
