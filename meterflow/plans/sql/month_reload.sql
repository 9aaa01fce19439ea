WITH reloaded AS (
    SELECT * FROM raw_trips WHERE _ETL_EXTRACT_DT IS DISTINCT FROM TIMESTAMP '2025-06-01 02:07:13'
    UNION ALL BY NAME
    SELECT * EXCLUDE (source_file), TIMESTAMP '2025-07-01 02:07:13' AS _ETL_EXTRACT_DT FROM landed_trips
    WHERE source_file LIKE '%/yellow\_tripdata\_2025-05.parquet' ESCAPE '\'
), staged_again AS ({staged:reloaded})
SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date, count(*) AS total_trips,
       avg(trip_distance) AS avg_trip_distance, sum(total_amount) AS total_revenue
FROM staged_again GROUP BY 1
