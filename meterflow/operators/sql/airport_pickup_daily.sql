SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date,
       count(*) AS trips, sum(airport_fee) AS airport_fees, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_trip_distance
FROM staged_trips
WHERE airport_fee > 0
GROUP BY 1
