"""Required-column checks on staged trips.

All sixteen checks are conditional counts in one aggregate, so the whole
report costs a single scan of the staging table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.functions import month_start


class QualityCheckFailed(RuntimeError):
    """Raised when a required staging column holds NULLs."""

    def __init__(self, failures: dict[str, int]):
        self.failures = failures
        detail = ", ".join(f"{k}={v}" for k, v in failures.items())
        super().__init__(f"required staging columns hold NULLs: {detail}")


def not_null_report(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per checked column: failing-row count and whether it passed.

    Always one row per column, also over an empty table.
    """
    cols = columns or S.REQUIRED_COLUMNS
    wide = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "failures")
    return long.select(
        "column_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def not_null_report_by_month(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The not-null report per pickup month holding staged rows."""
    cols = columns or S.REQUIRED_COLUMNS
    wide = staged.groupBy(month_start("tpep_pickup_datetime").alias("pickup_month")).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    long = wide.unpivot(["pickup_month"], cols, "column_name", "failures")
    return long.select("pickup_month", "column_name", F.col("failures").cast("bigint").alias("failures"))


def failed_columns(columns: list[str] | None = None) -> F.Column:
    """Sorted names of the checked columns that are NULL in a row."""
    cols = columns or S.REQUIRED_COLUMNS
    return F.array_sort(F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])))


def failing_rows(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Staged rows with at least one NULL checked column, repeats kept."""
    cond = None
    for c in columns or S.REQUIRED_COLUMNS:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return staged.filter(cond).select(
        "vendor_id",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_distance",
        "fare_amount",
        "total_amount",
        failed_columns(columns).alias("failed_columns"),
    )


def gate_failures(report: DataFrame) -> dict[str, int]:
    """The failing columns of a not-null report (a 16-row collect)."""
    return {r["column_name"]: int(r["failures"]) for r in report.filter(~F.col("passed")).collect()}


def not_null_report_by_vendor(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The not-null report per vendor (trips without a vendor form one group).

    Shows which vendor's feed sends incomplete records.
    """
    cols = columns or S.REQUIRED_COLUMNS
    wide = staged.groupBy(F.col("vendor_id").alias("__vendor")).agg(
        F.count(F.lit(1)).alias("staged_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    long = wide.unpivot(["__vendor", "staged_rows"], cols, "column_name", "failures")
    return long.select(
        F.col("__vendor").alias("vendor_id"), "column_name", F.col("failures").cast("bigint").alias("failures"), "staged_rows"
    )
