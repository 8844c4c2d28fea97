"""Estimate the effective meter tariff from observed fares."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from farehouse.functions.labels import month_label
from farehouse.runtime import materialize

# Below these fractions of the variance, a difference of moments is dominated by rounding error.
_COLLINEARITY_TOLERANCE = 1e-12
_NEAR_PERFECT_FIT_TOLERANCE = 1e-8


def fare_tariff_fit(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit a least-squares regression of standard-rate fares on distance and minutes per month.

    The fit is solved from covariances computed in a single pass. Months with too few trips or no
    unique solution get null estimates.
    """
    train_df = trips.filter("ratecodeid = 1").selectExpr(
        "month", "trip_distance AS x", "minutes AS z", "fare_amount AS y"
    )
    covariance_pairs = ("xx", "xz", "zz", "xy", "zy", "yy")
    moments_df = train_df.groupBy("month").agg(
        expr("count(*) AS trips"),
        expr("min(x) < max(x) AND min(z) < max(z) AS varies"),
        *(expr(f"avg({a}) AS mean_{a}") for a in "xzy"),
        *(expr(f"covar_pop({a}, {b}) AS {a}{b}") for a, b in covariance_pairs),
    )
    is_solvable_sql = f"trips >= {min_trips} AND varies AND xx * zz - xz * xz > {_COLLINEARITY_TOLERANCE} * xx * zz"
    fits_df = materialize(
        moments_df.selectExpr(
            "*", f"if({is_solvable_sql}, xx * zz - xz * xz, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "(zz * xy - xz * zy) / determinant AS per_mile",
            "(xx * zy - xz * xy) / determinant AS per_minute",
        )
        .selectExpr(
            "*",
            "mean_y - per_mile * mean_x - per_minute * mean_z AS base_fare",
            "yy - per_mile * xy - per_minute * zy AS mean_square",
        )
    )
    return _recompute_residuals(fits_df, train_df).select(
        month_label("month").alias("periodo"),
        "trips",
        "base_fare",
        "per_mile",
        "per_minute",
        expr("sqrt(mean_square) AS rmse"),
    )


def _recompute_residuals(fits_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Recompute the MSE from residuals in a second pass for months with a near-perfect fit."""
    near_perfect_df = fits_df.filter(
        f"mean_square < {_NEAR_PERFECT_FIT_TOLERANCE} * yy"
    )
    if near_perfect_df.isEmpty():
        return fits_df
    # Safe to broadcast: one row per month.
    by_month = train_df.join(broadcast(near_perfect_df), "month").groupBy("month")
    mse_df = by_month.agg(
        expr("avg(pow(y - base_fare - per_mile * x - per_minute * z, 2)) AS measured")
    )
    return fits_df.join(mse_df, "month", "left").withColumn(
        "mean_square", coalesce("measured", "mean_square")
    )
