SELECT trip_month, route_rank, pu_location_id, do_location_id, total_trips
FROM (
    SELECT trip_month, pu_location_id, do_location_id, total_trips,
           CAST(row_number() OVER (PARTITION BY trip_month
                                   ORDER BY total_trips DESC, pu_location_id, do_location_id) AS INTEGER) AS route_rank
    FROM (
        SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month,
               pu_location_id, do_location_id, count(*) AS total_trips
        FROM staged_trips
        GROUP BY 1, 2, 3
    ) AS pairs
) AS ranked
WHERE route_rank <= 10
