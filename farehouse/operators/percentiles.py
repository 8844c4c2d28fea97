"""Compute exact percentiles without holding a group's values in memory.

For P below 100, percentile P of n values is the value at zero-based index ``n * P // 100`` in
ascending order. There is no interpolation, and P = 50 gives the upper median.

Both functions take value counts without nulls, such as ``df.groupBy(*group_by, value_col).count()``,
and return one row per group with its size ``n`` and a column for each name in ``percentiles``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farehouse.operators.ordering import range_partition_and_sort


def low_cardinality_percentiles(
    counts_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute percentiles of low-cardinality values (e.g. fare cents) with one window per group."""
    return _select_percentiles(
        _add_cumulative_counts(counts_df, group_by, value_col),
        group_by,
        value_col,
        percentiles,
    )


def exact_percentiles(
    counts_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    slice_width: float | None = None,
) -> DataFrame:
    """Compute exact percentiles for values of any cardinality.

    Each group's values are split into buckets. Bucket sizes identify which buckets contain a target
    rank, and only those are ranked value by value. If the value range is known, pass ``slice_width``
    for fixed-width buckets; otherwise range partitioning sets the boundaries, which requires a sort.
    """
    if slice_width:
        # A nullable _slice would add a filter to one side of the join below, preventing the two
        # sides from reusing the same computation of the counts.
        bucketed_df = counts_df.selectExpr(
            "*", f"coalesce(floor({value_col} / {slice_width}), 0) AS _slice"
        )
    else:
        bucketed_df = range_partition_and_sort(counts_df, [*group_by, value_col])
    bucket_keys = [*group_by, "_slice"]
    bucket_sizes_df = bucketed_df.groupBy(bucket_keys).agg(expr("sum(count) AS count"))
    contains_target_rank = " OR ".join(
        f"n * {percentile} div 100 BETWEEN _through - count AND _through - 1"
        for percentile in percentiles.values()
    )
    target_buckets_df = (
        _add_cumulative_counts(bucket_sizes_df, group_by, "_slice")
        .filter(contains_target_rank)
        .selectExpr(*bucket_keys, "n", "_through - count AS _before")
    )
    ranked_df = bucketed_df.join(target_buckets_df, bucket_keys).withColumn(
        "_through", col("_before") + _running_count(bucket_keys, value_col)
    )
    return _select_percentiles(ranked_df, group_by, value_col, percentiles)


def _running_count(group_by: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("count").over(window)


def _add_cumulative_counts(
    counts_df: DataFrame, group_by: Sequence[str], order_col: str
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(order_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "_through": _running_count(group_by, order_col),
            "n": F.sum("count").over(unbounded_window),
        }
    )


def _select_percentiles(
    ranked_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    percentile_aggs = [
        expr(
            f"min(if(_through > n * {percentile} div 100, {value_col}, NULL)) AS {name}"
        )
        for name, percentile in percentiles.items()
    ]
    return ranked_df.groupBy(*group_by).agg(expr("max(n) AS n"), *percentile_aggs)
