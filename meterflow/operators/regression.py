"""Per-group least-squares fits from sufficient statistics.

The fit of ``fare = intercept + per_mile * distance + per_minute * minutes``
needs only means, variances and covariances per group. One aggregate gives them
all, and the normal equations are solved in closed form as column expressions.
Partial results are combined on the map side, so no group is ever collected
into one task or to the driver, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A design whose centred determinant is below this fraction of the product of
# the two variances has no unique minimiser (collinear or constant inputs).
SINGULAR_TOLERANCE = 1e-9


def least_squares_fit(df: DataFrame, group: str, y: str, x1: str, x2: str) -> DataFrame:
    """Per ``group``: n, intercept, both slopes and r2 of ``y ~ x1 + x2``.

    Coefficients and r2 are NULL when the minimiser is not unique; r2 is also
    NULL when ``y`` is constant.
    """
    rows = df.select(
        F.col(group), F.col(y).cast("double").alias("y"), F.col(x1).cast("double").alias("a"), F.col(x2).cast("double").alias("b")
    ).filter(F.col("y").isNotNull() & F.col("a").isNotNull() & F.col("b").isNotNull())
    sums = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("a").alias("ma"),
        F.avg("b").alias("mb"),
        F.var_pop("a").alias("saa"),
        F.var_pop("b").alias("sbb"),
        F.covar_pop("a", "b").alias("sab"),
        F.covar_pop("a", "y").alias("say"),
        F.covar_pop("b", "y").alias("sby"),
        F.var_pop("y").alias("syy"),
    )
    det = F.col("saa") * F.col("sbb") - F.col("sab") * F.col("sab")
    unique = (F.col("n") >= 3) & (det > F.lit(SINGULAR_TOLERANCE) * F.col("saa") * F.col("sbb")) & (det > 0)
    slope_a = F.when(unique, (F.col("say") * F.col("sbb") - F.col("sby") * F.col("sab")) / det)
    slope_b = F.when(unique, (F.col("sby") * F.col("saa") - F.col("say") * F.col("sab")) / det)
    fitted = sums.withColumns({"per_a": slope_a, "per_b": slope_b})
    sse = F.col("syy") - F.col("per_a") * F.col("say") - F.col("per_b") * F.col("sby")
    return fitted.select(
        F.col(group),
        F.col("n").alias("n_rows"),
        (F.col("my") - F.col("per_a") * F.col("ma") - F.col("per_b") * F.col("mb")).alias("intercept"),
        F.col("per_a").alias("slope_1"),
        F.col("per_b").alias("slope_2"),
        F.when(F.col("per_a").isNotNull() & (F.col("syy") > 0), F.lit(1.0) - F.greatest(sse, F.lit(0.0)) / F.col("syy")).alias("r2"),
    )


def fare_rate_fit(staged: DataFrame) -> DataFrame:
    """Fare per mile and per minute for each rate code, by least squares."""
    fit = least_squares_fit(
        staged.filter(F.col("ratecode_id").isNotNull()), "ratecode_id", "fare_amount", "trip_distance", "trip_duration"
    )
    return fit.select(
        "ratecode_id",
        F.col("n_rows").alias("n_trips"),
        "intercept",
        F.col("slope_1").alias("per_mile"),
        F.col("slope_2").alias("per_minute"),
        "r2",
    )
