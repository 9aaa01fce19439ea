SELECT source_file, file_month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE p >= CAST(file_month AS TIMESTAMP) AND p < CAST(file_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS in_month,
       count(*) FILTER (WHERE p < CAST(file_month AS TIMESTAMP)) AS earlier,
       count(*) FILTER (WHERE p >= CAST(file_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS later,
       count(*) FILTER (WHERE p IS NULL) AS no_pickup
FROM (
    SELECT source_file, tpep_pickup_datetime AS p,
           CAST(strptime(regexp_extract(source_file, '(\d{4}-\d{2})[^/]*$', 1) || '-01', '%Y-%m-%d') AS DATE) AS file_month
    FROM ({include:landed_rows})
) AS t
GROUP BY 1, 2
