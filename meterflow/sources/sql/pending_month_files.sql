SELECT CAST(m AS DATE) AS month, 'yellow_tripdata_' || strftime(m, '%Y-%m') || '.parquet' AS file_name
FROM range(DATE '2023-11-01', DATE '2025-08-01', INTERVAL 1 MONTH) AS months(m)
WHERE 'yellow_tripdata_' || strftime(m, '%Y-%m') || '.parquet' NOT IN (SELECT file_name FROM landed_files WHERE file_name IS NOT NULL)
