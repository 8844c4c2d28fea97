"""Distribution drift and outlier audits for the fares of valid trips."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.labels import month_label
from farehouse.functions.numbers import cents, cents_to_dollars
from farehouse.operators.percentiles import low_cardinality_percentiles
from farehouse.runtime import broadcast_if_small, materialize
from farehouse.schemas import MEASURE_TYPE, ROUTE_COLUMNS


def fare_distribution_drift(
    trips: DataFrame, baseline_year: int, bin_dollars: float = 5, num_bins: int = 21
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of fares against a baseline year.

    The last bin has no upper bound. Add-one smoothing gives empty bins a nonzero proportion.
    """
    binned = trips.selectExpr(
        "*", f"least(floor(fare_amount / {bin_dollars}), {num_bins - 1}) AS bin"
    )
    bin_counts_sql = ", ".join(
        f"count_if(bin = {bin_index})" for bin_index in range(num_bins)
    )
    histograms = binned.groupBy("month").agg(expr(f"array({bin_counts_sql}) AS own"))
    baseline_counts_sql = ", ".join(
        f"sum(if(year(month) = {baseline_year}, own[{bin_index}], 0))"
        for bin_index in range(num_bins)
    )
    with_baseline = histograms.withColumn(
        "baseline", histograms.selectExpr(f"array({baseline_counts_sql})").scalar()
    )

    def build_total_sql(histogram: str) -> str:
        return f"aggregate({histogram}, 0L, (total, n) -> total + n)"

    def build_proportions_sql(histogram: str) -> str:
        return f"transform({histogram}, in_bin -> (in_bin + 1) / ({build_total_sql(histogram)} + {num_bins}))"

    psi_terms = f"zip_with({build_proportions_sql('own')}, {build_proportions_sql('baseline')}, (p, q) -> (p - q) * ln(p / q))"
    return with_baseline.select(
        month_label("month").alias("periodo"),
        expr(f"{build_total_sql('own')} AS trips"),
        expr(
            f"aggregate({psi_terms}, 0d, (total, term) -> total + term) AS stability_index"
        ),
    )


def route_fare_outliers(
    trips: DataFrame, min_trips: int = 10, deviations: float = 5
) -> DataFrame:
    """Return trips with outlier fares on routes that have at least ``min_trips`` trips.

    A fare is an outlier if it differs from the route median by more than ``deviations`` times the
    median absolute deviation (MAD). The MAD is floored at $1.
    """
    with_fare_cents = trips.withColumn("fare", cents("fare_amount"))
    # The quality rules bound the fare, so this aggregation has a bounded number of rows per route.
    fare_counts = with_fare_cents.groupBy(*ROUTE_COLUMNS, "fare").count()
    medians = low_cardinality_percentiles(
        fare_counts, ROUTE_COLUMNS, "fare", {"median": 50}
    )
    abs_deviations = fare_counts.join(
        medians.filter(f"n >= {min_trips}").drop("n"), list(ROUTE_COLUMNS)
    ).selectExpr("*", "abs(fare - median) AS deviation")
    route_stats = low_cardinality_percentiles(
        abs_deviations, [*ROUTE_COLUMNS, "median"], "deviation", {"spread": 50}
    )
    amount_columns = {
        "fare_amount": "fare",
        "median_fare": "median",
        "median_deviation": "spread",
    }
    return (
        with_fare_cents.join(broadcast_if_small(route_stats), list(ROUTE_COLUMNS))
        .filter(f"abs(fare - median) > {deviations} * greatest(spread, 100)")
        .select(
            "pickup_datetime",
            "dropoff_datetime",
            *ROUTE_COLUMNS,
            *(
                cents_to_dollars(column).cast(MEASURE_TYPE).alias(name)
                for name, column in amount_columns.items()
            ),
        )
    )


def route_fare_clipping(
    trips: DataFrame, deviations: float = 3, max_passes: int = 10
) -> DataFrame:
    """Compute each route's plausible fare range using iterative sigma clipping.

    Each pass discards fares more than ``deviations`` standard deviations, plus a tenth of a cent,
    from the mean of the remaining fares. ``rounds`` counts the passes that discarded any fares.

    Trips are scanned once and aggregated into counts per fare. A route's remaining fares always
    form a range, so each pass needs only one state row per route. Routes that have converged are
    excluded from later passes.
    """
    fare_counts = materialize(trips.groupBy(*ROUTE_COLUMNS, "fare_amount").count())
    threshold = f"{deviations} * deviation + 0.001d"
    has_outliers = expr(
        f"greatest(mean_fare - min_fare, max_fare - mean_fare) > {threshold}"
    )
    route_stats = _summarize_fares(
        fare_counts.selectExpr("*", "0d AS mean_fare", "bigint(NULL) AS trips"), 0
    )
    converged = []
    for pass_number in range(1, max_passes + 1):
        route_stats = materialize(route_stats)
        if route_stats.filter(has_outliers).isEmpty():
            break
        converged.append(route_stats.filter(~has_outliers))
        inliers = fare_counts.join(
            route_stats.filter(has_outliers), list(ROUTE_COLUMNS)
        ).filter(
            f"fare_amount BETWEEN min_fare AND max_fare AND abs(fare_amount - mean_fare) <= {threshold}"
        )
        route_stats = _summarize_fares(inliers, pass_number)
    return reduce(DataFrame.union, converged, route_stats).drop("deviation")


def _summarize_fares(fare_counts: DataFrame, num_passes: int) -> DataFrame:
    """Compute fare statistics per route, centering on the previous mean for numerical stability."""
    mean_shift = "sum(count * (fare_amount - mean_fare)) / sum(count)"
    second_moment = "sum(count * pow(fare_amount - mean_fare, 2)) / sum(count)"
    return fare_counts.groupBy(*ROUTE_COLUMNS).agg(
        expr("coalesce(max(trips), sum(count)) AS trips"),
        expr("sum(count) AS kept"),
        expr(f"max(mean_fare) + {mean_shift} AS mean_fare"),
        expr("min(fare_amount) AS min_fare"),
        expr("max(fare_amount) AS max_fare"),
        expr(f"sqrt(greatest({second_moment} - pow({mean_shift}, 2), 0)) AS deviation"),
        expr(f"{num_passes} AS rounds"),
    )
