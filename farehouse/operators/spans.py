"""Gap-based sessionization of events.

A span is a row with key columns, ``first`` and ``last`` timestamps, and an ``events`` count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lag, lead

from farehouse.functions.times import epoch_micros, to_micros, time_slot


def build_bucketed_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and fixed time bucket of length ``gap``.

    Events in a bucket always belong to the same session. Pre-aggregating protects later window
    functions from skew: even a hot key has at most one row per bucket.
    """
    buckets = events.groupBy(*keys, time_slot(time_col, to_micros(gap)).alias("slot"))
    return buckets.agg(
        expr(f"min({time_col}) AS first"),
        expr(f"max({time_col}) AS last"),
        expr("count(*) AS events"),
    ).drop("slot")


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Transitively merge each key's spans that overlap or are at most ``gap`` apart.

    Each session is derived from the running aggregates at its last span and at the previous
    session's last span. Grouping by a session ID would add a second shuffle if a key is a double.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("first")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_aggregates = spans.withColumns(
        {
            "earliest": F.min("first").over(cumulative_window),
            "reach": F.max("last").over(cumulative_window),
            "total": F.sum("events").over(cumulative_window),
            "next": lead("first").over(ordered_window),
        }
    )
    micros_to_next = epoch_micros("next") - epoch_micros("reach")
    return running_aggregates.filter(
        isnull("next") | (micros_to_next > to_micros(gap))
    ).select(
        *keys,
        coalesce(lag("next").over(ordered_window), "earliest").alias("first"),
        col("reach").alias("last"),
        (col("total") - lag("total", default=0).over(ordered_window)).alias("events"),
    )
