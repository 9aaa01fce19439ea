WITH ranked AS (
    SELECT *, row_number() OVER (g ORDER BY fare_amount) AS place, count(*) OVER g AS peers
    FROM staged_trips WINDOW g AS (PARTITION BY ratecode_id, floor(trip_distance), floor(trip_duration / 5))
), judged AS (
    SELECT *, max(CASE WHEN place = peers // 2 + 1 THEN fare_amount END) OVER (PARTITION BY ratecode_id, floor(trip_distance), floor(trip_duration / 5)) AS usual_fare
    FROM ranked
)
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, ratecode_id, pu_location_id, do_location_id,
       trip_distance, trip_duration, fare_amount, usual_fare, peers
FROM judged WHERE fare_amount > 2 * usual_fare
