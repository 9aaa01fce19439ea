SELECT trip_date, location_id,
       CAST(sum(pickup) AS BIGINT) AS pickups,
       CAST(sum(dropoff) AS BIGINT) AS dropoffs,
       CAST(sum(pickup) - sum(dropoff) AS BIGINT) AS net_flow
FROM (
    SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date, pu_location_id AS location_id,
           1 AS pickup, 0 AS dropoff
    FROM staged_trips
    UNION ALL
    SELECT CAST(CAST(tpep_dropoff_datetime AS DATE) AS TIMESTAMP), do_location_id, 0, 1
    FROM staged_trips
) AS ends
GROUP BY 1, 2
