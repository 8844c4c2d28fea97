"""Low-cost approximate aggregations using mergeable sketches built per partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct

from farehouse.functions.labels import quoted
from farehouse.operators.conform import nans_to_nulls
from farehouse.operators.profile import group_by_file_month
from farehouse.schemas import ROUTE_COLUMNS

# HyperLogLog with 2**14 registers has a standard error of about 0.8%.
_REGISTER_BITS = 14


def approx_monthly_quantiles(
    raw: DataFrame,
    measures: Sequence[str] = ("trip_distance", "fare_amount", "total_amount"),
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of each measure's finite values by file month, within ``rank_error``."""
    finite_measures = {
        name: expr(f"if(abs({name}) < double('inf'), {name}, NULL)")
        for name in measures
    }
    quantiles_sql = ", ".join(f"{percent / 100}d" for percent in percents)
    summaries_sql = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS value_count,"
        f" percentile_approx({name}, array({quantiles_sql}), {round(1 / rank_error)}) AS estimates)"
        for name in measures
    )
    return (
        group_by_file_month(raw.withColumns(finite_measures))
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("anio", "mes", "inline(summaries)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .withColumn("pct", lit(list(percents))[col("place")])
        .select("anio", "mes", "measure", "pct", "value_count", "estimate")
    )


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count."""
    profiles = []
    for name in df.columns:
        column = quoted(name)
        sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_REGISTER_BITS})"
        counts = expr(f"count({column})"), expr(f"hll_sketch_estimate({sketch})")
        profiles.append(struct(lit(name), *counts))
    summary = nans_to_nulls(df).agg(array(*profiles).alias("profiles"))
    return summary.selectExpr(
        "inline(profiles) AS (column_name, present, distinct_estimate)"
    )


def approx_rolling_routes(trips: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute exact trip counts and approximate distinct routes over the trailing ``window_days``.

    Only dates with trips are returned.
    """
    daily_sketches = trips.groupBy("fecha").agg(
        expr("count(*) AS trips"),
        expr(
            f"hll_sketch_agg(xxhash64({', '.join(ROUTE_COLUMNS)}), {_REGISTER_BITS}) AS routes"
        ),
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1})) AS days_later"
        )
        .groupBy(expr("date_add(fecha, days_later) AS fecha"))
        .agg(
            expr("min(days_later) = 0 AS has_trips"),
            expr(f"sum(trips) AS trips_{window_days}d"),
            expr(
                f"hll_sketch_estimate(hll_union_agg(routes)) AS routes_{window_days}d"
            ),
        )
        .filter("has_trips")
        .drop("has_trips")
    )


def heavy_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the heavy-hitter routes that account for at least ``min_share`` of all trips.

    Per-partition route counts are already small and mergeable, so they replace a frequency sketch.
    They need the same single pass and give exact results.
    """
    route_counts = trips.groupBy(*ROUTE_COLUMNS).agg(expr("count(*) AS trips_estimate"))
    total_trips = route_counts.agg(F.sum("trips_estimate")).scalar()
    return route_counts.withColumn("all_trips", total_trips).filter(
        f"trips_estimate >= {min_share} * all_trips"
    )
