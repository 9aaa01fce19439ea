-- Staged rows of raw_trips in DuckDB, as an independent statement of the
-- staging rules. Exact decimal rounding is done in integers: money and
-- distance are scaled to 1e-8 units, elapsed time counts whole-second
-- boundaries, and every rounding is half away from zero.
SELECT
    CAST(Airport_fee AS DOUBLE) AS airport_fee,
    CAST(DOLocationID AS BIGINT) AS do_location_id,
    CAST(PULocationID AS BIGINT) AS pu_location_id,
    CAST(RatecodeID AS BIGINT) AS ratecode_id,
    CAST(VendorID AS BIGINT) AS vendor_id,
    date_trunc('second', _ETL_EXTRACT_DT) AS _etl_extract_dt,
    CAST(cbd_congestion_fee AS DOUBLE) AS cbd_congestion_fee,
    CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
    CAST(extra AS DOUBLE) AS extra,
    CAST(fare_amount AS DOUBLE) AS fare_amount,
    CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
    CAST(mta_tax AS DOUBLE) AS mta_tax,
    CAST(passenger_count AS BIGINT) AS passenger_count,
    CAST(payment_type AS BIGINT) AS payment_type,
    CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
    CAST(tip_amount AS DOUBLE) AS tip_amount,
    CAST(tolls_amount AS DOUBLE) AS tolls_amount,
    CAST(total_amount AS DOUBLE) AS total_amount,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    CAST(trip_distance AS DOUBLE) AS trip_distance,
    CAST((200 * s + 60) // 120 AS DOUBLE) / 100.0 AS trip_duration,
    CASE WHEN s = 0 THEN NULL
         ELSE CAST((2 * dist_n + h6 * 100) // (2 * h6 * 100) AS BIGINT) END AS trip_speed,
    CASE WHEN fare_n = 0 OR tip_n = 0 THEN NULL
         ELSE CAST(sign(tip_n) * ((2 * abs(tip_n) * 10000 + fare_n) // (2 * fare_n)) AS DOUBLE) / 100.0
    END AS tip_ratio_pct
FROM (
    SELECT *, (2 * s * 1000000 + 3600) // 7200 AS h6
    FROM (
        SELECT *,
            (epoch_us(tpep_dropoff_datetime) - ((epoch_us(tpep_dropoff_datetime) % 1000000) + 1000000) % 1000000) // 1000000
          - (epoch_us(tpep_pickup_datetime) - ((epoch_us(tpep_pickup_datetime) % 1000000) + 1000000) % 1000000) // 1000000
                AS s,
            CAST(round(trip_distance * 100000000) AS HUGEINT) AS dist_n,
            CAST(round(tip_amount * 100000000) AS HUGEINT) AS tip_n,
            CAST(round(fare_amount * 100000000) AS HUGEINT) AS fare_n
        FROM {source}
        WHERE fare_amount >= 0
          AND total_amount >= 0
          AND tpep_pickup_datetime < tpep_dropoff_datetime
          AND trip_distance >= 0.1
          AND trip_distance <= 100
          AND PULocationID IS NOT NULL
          AND DOLocationID IS NOT NULL
    ) AS with_seconds
) AS with_hours
