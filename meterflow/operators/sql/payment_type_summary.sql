SELECT payment_type,
       count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       avg(tip_amount) AS avg_tip_amount,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       avg(tip_ratio_pct) AS avg_tip_ratio_pct
FROM staged_trips
GROUP BY 1
