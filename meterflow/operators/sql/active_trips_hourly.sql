-- The trips under way are counted anew at each hour's start and at each pickup.
WITH trips AS (
    SELECT DISTINCT vendor_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS q FROM staged_trips
), hours AS (
    SELECT h FROM range(TIMESTAMP '2024-07-01', TIMESTAMP '2025-06-01', INTERVAL 1 HOUR) r(h)
), moments AS (
    SELECT h AS t FROM hours UNION SELECT p FROM trips WHERE p >= TIMESTAMP '2024-07-01' AND p < TIMESTAMP '2025-06-01'
), busy AS (
    SELECT t, count(*) AS n FROM moments JOIN trips ON p <= t AND q > t GROUP BY t
), peaks AS (
    SELECT date_trunc('hour', t) AS h, max(n) AS peak FROM busy GROUP BY 1
), lasting AS (
    SELECT h, sum(epoch_us(least(q, h + INTERVAL 1 HOUR)) - epoch_us(greatest(p, h))) / 3.6e9 AS mean
    FROM hours JOIN trips ON p < h + INTERVAL 1 HOUR AND q > h GROUP BY h
)
SELECT h AS hour_start, coalesce(peak, 0) AS peak_trips, coalesce(mean, 0) AS avg_trips
FROM hours LEFT JOIN peaks USING (h) LEFT JOIN lasting USING (h)
