"""Approximate summaries, the least-squares fit and the audit sample, against exact answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators import regression, sampling, sketches
from meterflow.plans import jobs


@pytest.fixture(scope="module")
def staged_rows(spark, data_root):
    staged = jobs.staged(spark, f"{data_root}/sf0.01").withColumn(
        "day", F.col("tpep_pickup_datetime").cast("date")
    )
    return staged, staged.select(
        "day", "fare_amount", "pu_location_id", "do_location_id", "tpep_pickup_datetime", "ratecode_id",
        "trip_distance", "trip_duration",
    ).collect()


def test_fare_quantiles_within_rank_error(staged_rows):
    staged, rows = staged_rows
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["day"]].append(r["fare_amount"])
    got = {r["trip_date"].date(): r for r in sketches.daily_fare_quantiles(staged.drop("day")).collect()}
    assert set(got) == set(by_day)
    for day, fares in by_day.items():
        fares.sort()
        n = len(fares)
        assert got[day]["total_trips"] == n
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(fares) if v == got[day][col]]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n), (day, q)


def test_distinct_routes_within_five_percent(staged_rows):
    staged, rows = staged_rows
    exact = defaultdict(set)
    for r in rows:
        exact[r["day"]].add((r["pu_location_id"], r["do_location_id"]))
    for r in sketches.daily_distinct_routes(staged.drop("day")).collect():
        truth = len(exact[r["trip_date"].date()])
        assert abs(r["distinct_routes_est"] - truth) <= 0.05 * truth


def test_heavy_hitters_rule(staged_rows):
    staged, rows = staged_rows
    per_month = defaultdict(Counter)
    for r in rows:
        per_month[r["tpep_pickup_datetime"].date().replace(day=1)][r["pu_location_id"]] += 1
    got = {(r["trip_month"], r["pu_location_id"]): r["est_trips"] for r in sketches.zone_heavy_hitters(staged.drop("day")).collect()}
    for month, counts in per_month.items():
        n = sum(counts.values())
        for zone, c in counts.items():
            if c >= 0.05 * n:
                assert abs(got[(month, zone)] - c) <= 0.01 * n
            if c < 0.04 * n:
                assert (month, zone) not in got


def test_fare_rate_fit_matches_lstsq(staged_rows):
    staged, rows = staged_rows
    groups = defaultdict(list)
    for r in rows:
        if r["ratecode_id"] is not None:
            groups[r["ratecode_id"]].append((r["fare_amount"], r["trip_distance"], r["trip_duration"]))
    got = {r["ratecode_id"]: r for r in regression.fare_rate_fit(staged.drop("day")).collect()}
    assert set(got) == set(groups)
    for code, pts in groups.items():
        y = np.array([p[0] for p in pts])
        x = np.array([[1.0, p[1], p[2]] for p in pts])
        assert got[code]["n_trips"] == len(pts)
        if len(pts) < 3 or np.linalg.matrix_rank(x) < 3:
            assert got[code]["per_mile"] is None
            continue
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        sse = float(((y - x @ coef) ** 2).sum())
        sst = float(((y - y.mean()) ** 2).sum())
        assert got[code]["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
        assert got[code]["per_mile"] == pytest.approx(coef[1], rel=1e-6, abs=1e-6)
        assert got[code]["per_minute"] == pytest.approx(coef[2], rel=1e-6, abs=1e-6)
        if sst > 0:
            assert got[code]["r2"] == pytest.approx(1 - sse / sst, rel=1e-6, abs=1e-6)


def test_fit_is_null_without_a_unique_minimiser(spark):
    df = spark.createDataFrame(
        [(1, 10.0, 1.0, 5.0), (1, 12.0, 2.0, 10.0), (2, 5.0, 1.0, 1.0), (2, 6.0, 2.0, 3.0)],
        "ratecode_id bigint, fare_amount double, trip_distance double, trip_duration double",
    )
    rows = {r["ratecode_id"]: r for r in regression.fare_rate_fit(df).collect()}
    assert rows[1]["per_mile"] is None and rows[1]["r2"] is None
    assert rows[2]["intercept"] is None


def test_audit_sample_is_a_bounded_sub_multiset(staged_rows):
    staged, _ = staged_rows
    staged = staged.drop("day")
    sample = sampling.audit_sample(staged)
    all_rows = Counter(map(repr, map(tuple, staged.collect())))
    drawn = Counter(map(repr, map(tuple, sample.collect())))
    assert not (drawn - all_rows)
    months = Counter(r[0] for r in staged.select(F.trunc(F.col("tpep_pickup_datetime").cast("date"), "MM")).collect())
    kept = Counter(r[0] for r in sample.select(F.trunc(F.col("tpep_pickup_datetime").cast("date"), "MM")).collect())
    for month, n in months.items():
        assert abs(kept[month] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert Counter(map(repr, map(tuple, sampling.audit_sample(staged).collect()))) == drawn
