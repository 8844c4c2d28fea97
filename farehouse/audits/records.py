"""Record-level audits for billing discrepancies, refunds and near-duplicate trips."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from farehouse.functions.labels import month_label
from farehouse.functions.numbers import cents, cents_to_dollars
from farehouse.functions.times import to_micros
from farehouse.operators.spans import merge_spans, build_bucketed_spans
from farehouse.schemas import CHARGE_COLUMNS, DROPOFF, PICKUP, ROUTE_COLUMNS

# Composite key that matches a refund to its original charge.
BILLED_TRIP_KEY = ("vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS)


def charge_reconciliation(trips: DataFrame) -> DataFrame:
    """Summarize valid trips whose total differs from fare plus charges, by month and vendor."""
    diff_cents = cents("total_amount") - sum(
        map(cents, CHARGE_COLUMNS), cents("fare_amount")
    )
    return (
        trips.select(expr("month AS periodo"), "vendor_id", diff_cents.alias("gap"))
        .groupBy("periodo", "vendor_id")
        .agg(
            expr("count(*) AS trips"),
            expr("count_if(gap > 0) AS overbilled"),
            expr("count_if(gap < 0) AS underbilled"),
            cents_to_dollars("sum(gap)").alias("net_gap"),
            cents_to_dollars("sum(abs(gap))").alias("absolute_gap"),
        )
        .withColumn("periodo", month_label("periodo"))
    )


def billing_entries(raw_trips: DataFrame) -> DataFrame:
    """Return raw charges and refunds with a complete key and a finite, nonzero ``total_amount``."""
    billed = raw_trips.filter(
        "abs(total_amount) > 0 AND abs(total_amount) < double('inf')"
    )
    entries = billed.selectExpr(
        "coalesce(vendorid, 0)",
        PICKUP,
        DROPOFF,
        "pulocationid",
        "dolocationid",
        "total_amount",
    )
    return entries.toDF(*BILLED_TRIP_KEY, "total_amount").dropna()


def reversal_matching(raw_trips: DataFrame) -> DataFrame:
    """Count refunds, charges and matched pairs for each refunded trip and amount."""
    grouped = billing_entries(raw_trips).groupBy(
        *BILLED_TRIP_KEY, expr("abs(total_amount) AS amount")
    )
    counts = grouped.agg(
        expr("count_if(total_amount < 0) AS refunds"),
        expr("count_if(total_amount > 0) AS charges"),
    )
    return counts.filter("refunds > 0").selectExpr(
        "*", "least(refunds, charges) AS matched"
    )


def near_duplicate_trips(
    trips: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Cluster otherwise matching valid trips with consecutive pickups up to ``max_gap`` apart.

    Trips are first clustered within each day, which spreads hot keys across many tasks.
    Only clusters near midnight are then merged across days.
    """
    keys = ["vendor_id", *ROUTE_COLUMNS, "trip_distance", "total_amount"]
    spans = build_bucketed_spans(trips, [*keys, "fecha"], "pickup_datetime", max_gap)
    gap_sql = f"INTERVAL {to_micros(max_gap)} MICROSECONDS"
    near_midnight = expr(f"date(first - {gap_sql}) < date(last + {gap_sql})")
    daily_clusters = (
        merge_spans(spans, [*keys, "fecha"], max_gap)
        .filter(near_midnight | expr("first < last"))
        .withColumn("fecha", when(~near_midnight, col("fecha")))
    )
    clusters = (
        merge_spans(daily_clusters, [*keys, "fecha"], max_gap)
        .filter("first < last")
        .drop("fecha")
    )
    return clusters.toDF(*keys, "first_pickup", "last_pickup", "records")
