WITH brought AS (
    SELECT DISTINCT date_trunc('day', tpep_pickup_datetime) AS day, _etl_extract_dt AS load FROM staged_trips
)
SELECT CAST(day AS TIMESTAMP) AS trip_date, count(*) AS total_trips, avg(trip_distance) AS avg_trip_distance, sum(total_amount) AS total_revenue,
       load AS valid_from,
       (SELECT min(later.load) FROM brought later WHERE later.day = b.day AND (b.load IS NULL OR later.load > b.load)) AS valid_to
FROM brought b JOIN staged_trips t
ON date_trunc('day', t.tpep_pickup_datetime) = b.day AND (t._etl_extract_dt IS NULL OR t._etl_extract_dt <= b.load)
GROUP BY day, load
