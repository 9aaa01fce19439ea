SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
       count(*) AS total_trips,
       avg(trip_duration) AS avg_trip_duration,
       sum(total_amount) AS total_revenue
FROM staged_trips
GROUP BY 1, 2
