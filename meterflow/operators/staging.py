"""Raw trips to staging rows: filter, type, rename and derive the metrics.

All of it is one narrow projection and filter over the raw table, so Spark runs
it inside a single whole-stage-codegen span next to the Parquet scan, with the
range and NULL tests pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.functions import month_start
from meterflow.functions.numeric import tip_ratio_sql, trip_duration_sql, trip_speed_sql
from meterflow.functions.timefns import epoch_seconds_sql, ref, whole_seconds_sql

# Inclusive bounds of a believable trip distance, in miles.
MIN_DISTANCE = 0.1
MAX_DISTANCE = 100.0

# Staging filters by name, each a condition that a kept raw row satisfies.
# A NULL operand makes the condition NULL, which rejects the row.
FILTER_RULES: list[tuple[str, str]] = [
    ("fare_negative", "fare_amount >= 0"),
    ("total_negative", "total_amount >= 0"),
    ("not_chronological", "tpep_pickup_datetime < tpep_dropoff_datetime"),
    ("distance_out_of_range", f"trip_distance >= {MIN_DISTANCE} AND trip_distance <= {MAX_DISTANCE}"),
    ("pickup_location_missing", "PULocationID IS NOT NULL"),
    ("dropoff_location_missing", "DOLocationID IS NOT NULL"),
]


def rule_condition(name: str) -> Column:
    """The keep-condition of one named staging filter."""
    return F.expr(dict(FILTER_RULES)[name])


def keep_condition_sql() -> str:
    """Conjunction of every staging filter over raw values, as SQL."""
    return " AND ".join(f"({rule})" for _, rule in FILTER_RULES)


def keep_condition() -> Column:
    """Conjunction of every staging filter over raw values."""
    return F.expr(keep_condition_sql())


def _typed_sql() -> list[str]:
    cols = []
    for stage_name, raw_name, dtype in S.STAGING_FIELDS:
        value = whole_seconds_sql(raw_name) if raw_name == S.LOAD_STAMP else ref(raw_name)
        cols.append(f"CAST({value} AS {dtype.simpleString()}) AS {stage_name}")
    return cols


def _metric_sql() -> list[str]:
    # Elapsed time counts the whole-second boundaries between pickup and
    # dropoff; both time metrics share the expression, which generated code
    # evaluates once per row.
    elapsed = f"{epoch_seconds_sql('tpep_dropoff_datetime')} - {epoch_seconds_sql('tpep_pickup_datetime')}"
    return [
        f"{trip_duration_sql(elapsed)} AS trip_duration",
        f"{trip_speed_sql('trip_distance', elapsed)} AS trip_speed",
        f"{tip_ratio_sql('tip_amount', 'fare_amount')} AS tip_ratio_pct",
    ]


def stage_trips(raw: DataFrame) -> DataFrame:
    """Staging rows of a raw trip DataFrame.

    Filters run on raw values before any cast; repeated rows and keys all stay.
    The result has exactly the staging columns, in staging order. The whole
    step is one filter and one projection over the raw columns (the metrics
    read the raw distance, tip, fare and times, which staging keeps
    unchanged), so the plan is built and analysed once.
    """
    return raw.filter(keep_condition_sql()).selectExpr(*_typed_sql(), *_metric_sql())


def with_pickup_month(staged: DataFrame) -> DataFrame:
    """Add the staging partition column, the first day of the pickup month."""
    return staged.withColumn(S.STAGING_PARTITION, month_start("tpep_pickup_datetime"))


def reject_counts(raw: DataFrame) -> DataFrame:
    """Rows each staging filter rejects, plus those rejected by any filter.

    One pass over the raw table: every rule is a conditional count in a single
    global aggregate, unpivoted to one row per rule.
    """
    aggs = []
    broken_any = None
    for name, _ in FILTER_RULES:
        broken = F.coalesce(~rule_condition(name), F.lit(True))
        broken_any = broken if broken_any is None else (broken_any | broken)
        aggs.append(F.count_if(broken).alias(name))
    aggs.append(F.count_if(broken_any).alias("any_rule"))
    wide = raw.agg(*aggs)
    names = [n for n, _ in FILTER_RULES] + ["any_rule"]
    return wide.unpivot([], names, "rule", "rejected_rows").select(
        "rule", F.col("rejected_rows").cast("bigint")
    )
