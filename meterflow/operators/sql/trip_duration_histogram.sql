SELECT bin_start, trips, trips / sum(trips) OVER () AS share, avg_trip_distance
FROM (
    SELECT CAST(CASE WHEN trip_duration < 120 THEN 5 * floor(trip_duration / 5) ELSE 120 END AS INTEGER) AS bin_start,
           count(*) AS trips, avg(trip_distance) AS avg_trip_distance
    FROM staged_trips
    GROUP BY 1
) AS bins
