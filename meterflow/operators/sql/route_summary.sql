SELECT pu_location_id, do_location_id,
       count(*) AS total_trips,
       avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration) AS avg_trip_duration,
       avg(fare_amount) AS avg_fare,
       sum(total_amount) AS total_revenue
FROM staged_trips
GROUP BY 1, 2
