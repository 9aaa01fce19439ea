SELECT * EXCLUDE (source_file), TIMESTAMP '2025-07-01 02:07:13' AS _ETL_EXTRACT_DT FROM ({include:landed_rows}) AS l
