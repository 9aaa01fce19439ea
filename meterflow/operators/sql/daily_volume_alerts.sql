WITH days AS (
    SELECT CAST(d AS TIMESTAMP) AS trip_date,
           (SELECT count(*) FROM staged_trips WHERE CAST(tpep_pickup_datetime AS DATE) = CAST(d AS DATE)) AS total_trips
    FROM range(TIMESTAMP '2024-07-01', TIMESTAMP '2025-06-01', INTERVAL 1 DAY) AS r(d)
), usual AS (
    SELECT a.trip_date, a.total_trips,
           CASE WHEN count(b.trip_date) = 4 THEN median(b.total_trips) END AS usual_trips
    FROM days a LEFT JOIN days b ON date_diff('day', b.trip_date, a.trip_date) IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, CASE WHEN usual_trips IS NULL THEN 'unknown' WHEN 2 * total_trips < usual_trips THEN 'low'
               WHEN total_trips > 2 * usual_trips THEN 'high' ELSE 'normal' END AS status
FROM usual
