SELECT CAST(floor(trip_distance) AS INTEGER) AS bin_start,
       count(*) AS trips, avg(fare_amount) AS avg_fare, avg(trip_duration) AS avg_trip_duration
FROM staged_trips
GROUP BY 1
