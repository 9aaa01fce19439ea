SELECT _etl_extract_dt, file_month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE p >= fm_ts AND p < next_ts) AS on_time,
       count(*) FILTER (WHERE p < fm_ts) AS late,
       count(*) FILTER (WHERE p > _etl_extract_dt) AS after_load,
       count(*) FILTER (WHERE p IS NULL OR (p >= next_ts AND p <= _etl_extract_dt)) AS other,
       CAST(max(CASE WHEN p < fm_ts THEN date_diff('day', CAST(p AS DATE), file_month) END) AS INTEGER) AS max_lag_days
FROM (
    SELECT _ETL_EXTRACT_DT AS _etl_extract_dt,
           CAST(date_trunc('month', _ETL_EXTRACT_DT) - INTERVAL 1 MONTH AS DATE) AS file_month,
           CAST(date_trunc('month', _ETL_EXTRACT_DT) - INTERVAL 1 MONTH AS TIMESTAMP) AS fm_ts,
           CAST(date_trunc('month', _ETL_EXTRACT_DT) AS TIMESTAMP) AS next_ts,
           tpep_pickup_datetime AS p
    FROM raw_trips
    WHERE _ETL_EXTRACT_DT IS NOT NULL
) AS t
GROUP BY 1, 2
