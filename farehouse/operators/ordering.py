"""Sort rows and assign surrogate keys. Sorts are ascending, with nulls last."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from farehouse.runtime import create_local_dataframe, materialize
from farehouse.schemas import BIGINT, INT, schema


def order_and_limit(
    df: DataFrame, order: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Sort rows, optionally returning only the first ``limit``, which avoids a full sort."""
    sorted_df = df.orderBy(*map(asc_nulls_last, order))
    return sorted_df if limit is None else sorted_df.limit(limit)


def preview(df: DataFrame, limit: int = 5, order: Sequence[str] = ()) -> DataFrame:
    """Return up to ``limit`` rows. The result is deterministic only if ``order`` is given."""
    return order_and_limit(df, order, limit) if order else df.limit(limit)


def preview_groups(
    df: DataFrame, group_by: Sequence[str], order: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``place``.

    Spark applies the limit before the shuffle.
    """
    window = Window.partitionBy(*group_by).orderBy(*map(asc_nulls_last, order))
    return df.withColumn("place", row_number().over(window)).filter(f"place <= {limit}")


def range_partition_and_sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Split rows into range partitions of similar size and sort within each.

    ``_slice`` is the partition ID and follows the sort order; ``_place`` increments by one within
    a partition. To avoid skew, ties are salted with the input partition ID, which is stable across
    task retries. The result is materialized because the range boundaries come from sampling.
    """
    sort_keys = [asc_nulls_last(column) for column in order]
    salted_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(*sort_keys, "_origin")
    id_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(
        partitioned_df.drop("_origin")
        .sortWithinPartitions(*sort_keys)
        .withColumns(id_columns)
    )


def assign_surrogate_keys(
    df: DataFrame, key_col: str, order: Sequence[str], after: int = 0
) -> DataFrame:
    """Prepend consecutive surrogate keys, starting at ``after + 1``, to a DataFrame of any size."""
    partitioned_df = range_partition_and_sort(df, order)
    partition_stats = (
        partitioned_df.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets = []
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, after + 1 - first_row_id))
        after += row_count
    # Safe to broadcast: one row per shuffle partition.
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, schema(_slice=INT, _shift=BIGINT)
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), "_slice")
    return joined_df.select(expr("_place + _shift").alias(key_col), *df.columns)


def assign_calendar_keys(
    df: DataFrame, key_col: str, stored_df: DataFrame | None = None
) -> DataFrame:
    """Assign sequential keys to daily or monthly rows, ordered by all columns.

    Keys continue from the highest key in ``stored_df``, if given. With one row per day or month,
    the input stays small regardless of trip volume, so it is sorted as a single array.
    """
    indexed_df = df.selectExpr(
        "posexplode(sort_array(collect_list(struct(*)))) AS (place, row)"
    )
    key = expr("place + 1L")
    if stored_df is not None:
        key += stored_df.selectExpr(f"coalesce(max({key_col}), 0)").scalar()
    return indexed_df.select(key.alias(key_col), "row.*")
