SELECT trip_date, revenue,
       sum(revenue) OVER (PARTITION BY date_trunc('month', trip_date) ORDER BY trip_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date
FROM (
    SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date, sum(total_amount) AS revenue
    FROM staged_trips
    GROUP BY 1
) AS daily
