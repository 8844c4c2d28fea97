"""Route-level reports. A route is an ordered pair of pickup and dropoff locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, broadcast, desc, expr, row_number

from farehouse.functions.labels import month_label
from farehouse.functions.times import is_weekend
from farehouse.operators.percentiles import exact_percentiles
from farehouse.runtime import materialize
from farehouse.schemas import ROUTE_COLUMNS


def top_routes_per_month(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` routes by trip count, with their rank in the previous month.

    Ties are broken by ascending location IDs. To avoid ranking every route, a top route's previous
    rank is computed by counting the routes that sort at or before it in that month.
    """
    route_counts = materialize(
        trips.groupBy("month", *ROUTE_COLUMNS).agg(expr("count(*) AS trips"))
    )
    with_sort_key = route_counts.selectExpr(
        "*", f"struct(-trips AS lead, {', '.join(ROUTE_COLUMNS)}) AS standing"
    )
    rank = row_number().over(
        Window.partitionBy("month").orderBy(desc("trips"), *ROUTE_COLUMNS)
    )
    # Every DataFrame broadcast below has at most `top_n` rows per month.
    top_routes = route_counts.withColumn("place", rank).filter(f"place <= {top_n}")
    monthly_totals = route_counts.groupBy("month").agg(expr("sum(trips) AS total"))

    previous_month = with_sort_key.withColumn("month", add_months("month", 1))
    previous_sort_keys = previous_month.join(
        broadcast(top_routes), ["month", *ROUTE_COLUMNS]
    ).selectExpr("month", "place", "standing AS leader_standing")
    previous_ranks = (
        previous_month.join(broadcast(previous_sort_keys), "month")
        .groupBy("month", "place")
        .agg(expr("int(count_if(standing <= leader_standing)) AS previous_place"))
    )
    return (
        top_routes.join(broadcast(monthly_totals), "month")
        .join(broadcast(previous_ranks), ["month", "place"], "left")
        .select(
            month_label("month").alias("periodo"),
            "place",
            *ROUTE_COLUMNS,
            "trips",
            expr("trips / total AS share"),
            "previous_place",
        )
    )


def route_duration_percentiles(
    trips: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact trip duration percentiles in minutes per route, for weekdays and weekends."""
    group_keys = [*ROUTE_COLUMNS, "es_finde"]
    duration_counts = (
        trips.withColumn("es_finde", is_weekend("fecha"))
        .groupBy(*group_keys, "minutes")
        .count()
    )
    percentile_columns = {f"p{percent}_minutes": percent for percent in percents}
    # The quality rules cap trip duration, which bounds the number of six-second buckets.
    percentiles = exact_percentiles(
        duration_counts, group_keys, "minutes", percentile_columns, slice_width=0.1
    )
    return percentiles.withColumnRenamed("n", "trips")
