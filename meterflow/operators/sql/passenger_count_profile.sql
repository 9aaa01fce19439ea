SELECT passenger_count, trips, avg_trip_distance, avg_total_amount, trips / sum(trips) OVER () AS share
FROM (
    SELECT passenger_count, count(*) AS trips, avg(trip_distance) AS avg_trip_distance,
           avg(total_amount) AS avg_total_amount
    FROM staged_trips
    GROUP BY 1
) AS groups
