SELECT ratecode_id, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_trip_distance, sum(total_amount) AS revenue
FROM staged_trips
GROUP BY 1
