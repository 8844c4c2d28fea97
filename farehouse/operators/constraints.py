"""Validate database-style constraints with queries, since Parquet tables do not enforce them."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, when

from farehouse.runtime import create_local_dataframe
from farehouse.schemas import BIGINT, INT, schema


class ForeignKey(NamedTuple):
    """A foreign key from ``column`` to ``key`` in ``dimension``. Both must hold integer values."""

    column: str
    dimension: DataFrame
    key: str


def count_violations(
    df: DataFrame,
    group_cols: Sequence[str],
    foreign_keys: Mapping[str, ForeignKey],
    checks: Mapping[str, Column] | None = None,
    weight: str = "1",
) -> DataFrame:
    """Count ``violations`` per group and ``constraint_name`` in one scan, including zero counts.

    Null foreign keys and checks that evaluate to true count as violations. Rows are aggregated by
    key value before joining the dimensions, so key skew and large dimensions are not a concern. For
    pre-aggregated input, ``weight`` gives the number of source rows each row represents.
    """
    checks = checks or {}
    names = [*foreign_keys, *checks]
    # Model each check as a foreign key into a dimension whose only key is 0.
    values = [expr(f"bigint({fk.column})") for fk in foreign_keys.values()]
    values += [when(is_violation, 1).otherwise(0) for is_violation in checks.values()]
    key_schema = schema(place=INT, value=BIGINT)
    passing_rows = [(i, 0) for i in range(len(foreign_keys), len(names))]
    valid_keys_df = create_local_dataframe(df.sparkSession, passing_rows, key_schema)
    for i, fk in enumerate(foreign_keys.values()):
        valid_keys_df = valid_keys_df.union(
            fk.dimension.selectExpr(str(i), f"bigint({fk.key})")
        )

    exploded_df = df.select("*", posexplode(array(*values)).alias(*key_schema.names))
    counts_df = exploded_df.groupBy(*group_cols, *key_schema.names).agg(
        expr(f"sum({weight}) AS count")
    )
    if not group_cols:
        placeholder_df = create_local_dataframe(
            df.sparkSession, [(i, 0) for i in range(len(names))], key_schema
        )
        counts_df = counts_df.union(placeholder_df.selectExpr("*", "0L"))
    joined_df = counts_df.join(
        valid_keys_df.distinct().selectExpr("*", "true AS known"),
        key_schema.names,
        "left",
    )
    name_col = lit(names)[col("place")].alias("constraint_name")
    return joined_df.groupBy(*group_cols, name_col).agg(
        expr("sum(if(known, 0, count)) AS violations")
    )


def count_key_violations(
    df: DataFrame, key: str, constraint_name: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows with a null or duplicate key per group, in the :func:`count_violations` format."""
    grouped = df.groupBy(*group_cols, key).count().groupBy(*group_cols)
    violations_sql = (
        f"coalesce(sum(if({key} IS NULL OR count > 1, count, 0)), 0) AS violations"
    )
    return grouped.agg(
        lit(constraint_name).alias("constraint_name"), expr(violations_sql)
    )


def require_unique_keys(dfs_by_key: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` unless each key column is unique and non-null in its DataFrame."""
    count_dfs = (count_key_violations(df, key, key) for key, df in dfs_by_key.items())
    violations = reduce(DataFrame.union, count_dfs).filter("violations > 0").collect()
    if violations:
        details = ", ".join(
            f"{key} ({row_count} rows)" for key, row_count in sorted(violations)
        )
        raise ValueError(f"null or repeated keys in {details}")
