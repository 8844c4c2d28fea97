"""DataFrame helpers shared by the operators."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    transform,
)

from farehouse.runtime import broadcast_if_small, materialize_and_measure

HOT_KEYS = 50_000


def text_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if lambdas reference it."""
    return transform(array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a lookup table when the join keys may be heavily skewed.

    The lookup must have one row per key, with the key's frequency in ``count_col``. It is
    materialized, then broadcast if its measured size is small enough. Otherwise the same is done
    for just the hot keys (above ``1 / HOT_KEYS`` of the total count), so their rows avoid a
    shuffle and only rows with less frequent keys are shuffled.
    """
    lookup, is_small = materialize_and_measure(lookup)
    if is_small:
        return rows.join(broadcast(lookup), keys, how)
    total = lookup.agg(F.sum(count_col)).first()[0] or 0
    hot_keys = broadcast_if_small(lookup.filter(col(count_col) > total / HOT_KEYS))
    # Null keys never match, but a shuffle would still send them all to one task.
    has_null_key = reduce(or_, map(isnull, keys))
    map_side = rows.join(hot_keys, keys, how).filter(
        has_null_key | isnotnull(count_col)
    )
    shuffled = (
        rows.filter(~has_null_key)
        .join(hot_keys, keys, "left_anti")
        .join(lookup, keys, how)
    )
    return map_side.unionByName(shuffled)
