WITH sides AS (
    SELECT *, tpep_pickup_datetime >= TIMESTAMP '2025-01-05' AS late, trip_distance / nullif(trip_duration, 0) * 60 AS mph
    FROM staged_trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2024-10-13' AND tpep_pickup_datetime < TIMESTAMP '2025-03-30'
)
SELECT pu_location_id, count(*) FILTER (NOT late) AS trips_before, count(*) FILTER (late) AS trips_after,
       (count(*) FILTER (late) - count(*) FILTER (NOT late)) / nullif(count(*) FILTER (NOT late), 0) * 100 AS trips_change_pct,
       avg(total_amount) FILTER (NOT late) AS avg_total_before, avg(total_amount) FILTER (late) AS avg_total_after,
       avg(mph) FILTER (NOT late) AS avg_speed_before, avg(mph) FILTER (late) AS avg_speed_after,
       avg(CASE WHEN cbd_congestion_fee > 0 THEN 1.0 ELSE 0.0 END) FILTER (late) AS charged_share
FROM sides GROUP BY 1
