SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
       count(*) AS card_trips,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       avg(tip_ratio_pct) AS avg_tip_ratio_pct,
       sum(tip_amount) AS total_tips
FROM staged_trips
WHERE payment_type = 1
GROUP BY 1
