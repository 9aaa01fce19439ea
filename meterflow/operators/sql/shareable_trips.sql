WITH trips AS (
    SELECT row_number() OVER () AS n, pu_location_id AS pu, do_location_id AS d, coalesce(vendor_id, -1) AS v,
           epoch_us(tpep_pickup_datetime) AS p, epoch_us(tpep_dropoff_datetime) AS q
    FROM staged_trips
), shared AS (
    SELECT DISTINCT a.n FROM trips a JOIN trips b
    ON a.pu = b.pu AND a.d = b.d AND abs(a.p - b.p) <= 300000000 AND (a.v, a.p, a.q) <> (b.v, b.p, b.q)
)
SELECT pu AS pu_location_id, count(*) AS trips, count(shared.n) AS shareable_trips, count(shared.n) / count(*) AS shareable_share
FROM trips LEFT JOIN shared USING (n) GROUP BY pu
