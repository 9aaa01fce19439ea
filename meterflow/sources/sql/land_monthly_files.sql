SELECT CAST(m AS DATE) AS month, name AS file_name,
       CASE WHEN name IN (SELECT file_name FROM landed_files WHERE file_name IS NOT NULL) THEN 'skipped'
            WHEN n > 0 THEN 'landed' ELSE 'missing' END AS status,
       CAST(CASE WHEN name IN (SELECT file_name FROM landed_files WHERE file_name IS NOT NULL) THEN 0 ELSE n END AS BIGINT) AS rows_written
FROM (
    SELECT m, 'yellow_tripdata_' || strftime(m, '%Y-%m') || '.parquet' AS name,
           (SELECT count(*) FROM (SELECT source_file FROM landed_trips UNION ALL SELECT source_file FROM legacy_trips) AS s
             WHERE s.source_file LIKE '%/yellow_tripdata_' || strftime(m, '%Y-%m') || '.parquet') AS n
    FROM range(DATE '2024-05-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS months(m)
) AS manifest
