SELECT trip_date, sum_fare_amount, sum_extra, sum_mta_tax, sum_tip_amount, sum_tolls_amount,
       sum_improvement_surcharge, sum_congestion_surcharge, sum_airport_fee, sum_cbd_congestion_fee,
       sum_total_amount,
       coalesce(sum_total_amount, 0) - (coalesce(sum_fare_amount, 0) + coalesce(sum_extra, 0)
           + coalesce(sum_mta_tax, 0) + coalesce(sum_tip_amount, 0) + coalesce(sum_tolls_amount, 0)
           + coalesce(sum_improvement_surcharge, 0) + coalesce(sum_congestion_surcharge, 0)
           + coalesce(sum_airport_fee, 0) + coalesce(sum_cbd_congestion_fee, 0)) AS charge_gap
FROM (
    SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS trip_date,
           sum(fare_amount) AS sum_fare_amount, sum(extra) AS sum_extra, sum(mta_tax) AS sum_mta_tax,
           sum(tip_amount) AS sum_tip_amount, sum(tolls_amount) AS sum_tolls_amount,
           sum(improvement_surcharge) AS sum_improvement_surcharge,
           sum(congestion_surcharge) AS sum_congestion_surcharge, sum(airport_fee) AS sum_airport_fee,
           sum(cbd_congestion_fee) AS sum_cbd_congestion_fee, sum(total_amount) AS sum_total_amount
    FROM staged_trips
    GROUP BY 1
) AS daily
