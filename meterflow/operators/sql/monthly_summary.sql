SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month,
       count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       sum(tip_amount) AS total_tips,
       avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration) AS avg_trip_duration
FROM staged_trips
GROUP BY 1
