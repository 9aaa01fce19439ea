WITH long AS (
    SELECT s, c, v FROM (
        SELECT _ETL_EXTRACT_DT AS s, CAST(columns(* EXCLUDE (_ETL_EXTRACT_DT, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag)) AS DOUBLE)
        FROM raw_trips
    ) UNPIVOT INCLUDE NULLS (v FOR c IN (columns(* EXCLUDE (s))))
), loads AS (
    SELECT s, row_number() OVER (ORDER BY s NULLS FIRST) AS k FROM (SELECT DISTINCT _ETL_EXTRACT_DT AS s FROM raw_trips)
), counts AS (
    SELECT k, c, v, count(*) AS n FROM long JOIN loads ON long.s IS NOT DISTINCT FROM loads.s GROUP BY ALL
), sizes AS (
    SELECT k, c, sum(n) AS rows, coalesce(sum(n) FILTER (v IS NULL), 0) AS nulls FROM counts GROUP BY ALL
), steps AS (
    SELECT b.k, b.c, x.v,
           sum(CASE WHEN x.k = b.k THEN x.n ELSE 0 END) / (b.rows - b.nulls) AS now, sum(CASE WHEN x.k < b.k THEN x.n ELSE 0 END) / (a.rows - a.nulls) AS before
    FROM sizes b JOIN sizes a ON a.c = b.c AND a.k = b.k - 1 JOIN counts x ON x.c = b.c AND x.k IN (a.k, b.k)
    WHERE x.v IS NOT NULL AND b.rows > b.nulls AND a.rows > a.nulls GROUP BY b.k, b.c, x.v, b.rows, b.nulls, a.rows, a.nulls
), gaps AS (
    SELECT k, c, abs(sum(now) OVER w - sum(before) OVER w) AS gap FROM steps WINDOW w AS (PARTITION BY k, c ORDER BY v)
)
SELECT s AS _etl_extract_dt, b.c AS column_name, a.nulls / a.rows AS null_share_before, b.nulls / b.rows AS null_share,
       (SELECT max(gap) FROM gaps g WHERE g.k = b.k AND g.c = b.c) AS shift
FROM sizes b JOIN sizes a ON a.c = b.c AND a.k = b.k - 1 JOIN loads ON loads.k = b.k
