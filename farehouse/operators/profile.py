"""Profile tables for row counts, missing values and time ranges, each in a single scan."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, lit, to_date

from farehouse.functions.labels import quoted
from farehouse.operators.conform import nans_to_nulls
from farehouse.schemas import DROPOFF, PICKUP

_KEY_COLUMNS = {
    "nulos_pickup": PICKUP,
    "nulos_dropoff": DROPOFF,
    "nulos_dist": "trip_distance",
    "nulos_total": "total_amount",
}


def group_by_file_month(raw_df: DataFrame) -> GroupedData:
    """Group raw rows by source file year (``anio``) and month (``mes``)."""
    return raw_df.groupBy(expr("_anio AS anio"), expr("_mes AS mes"))


def group_by_pickup_month(trips_df: DataFrame, pickup_col: str = PICKUP) -> GroupedData:
    """Group trips by pickup year (``anio``) and month (``mes``). Nulls form their own group."""
    return trips_df.groupBy(
        expr(f"year({pickup_col}) AS anio"), expr(f"month({pickup_col}) AS mes")
    )


def pickup_range_aggregates(pickup_col: str = PICKUP) -> list[Column]:
    """Return aggregate expressions for the earliest and latest pickup times."""
    return [
        expr(f"min({pickup_col}) AS fecha_min"),
        expr(f"max({pickup_col}) AS fecha_max"),
    ]


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as column ``n``."""
    return df.selectExpr("count(*) AS n")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name (``tabla``) and row count (``filas``)."""
    count_dfs = (row_count(df).select(lit(name), "n") for name, df in tables.items())
    return reduce(DataFrame.union, count_dfs).toDF("tabla", "filas")


def profile_raw_trips(raw_df: DataFrame) -> DataFrame:
    """Pre-aggregate raw trips for the dimensions and the retention report in a single scan.

    The result has one row per pickup date, with its earliest pickup and row count (``filas``), and
    one row per pickup location and per dropoff location. Raw column names are preserved, so it can
    replace the raw data when building the dimensions.
    """
    keys = ["fecha", "pulocationid", "dolocationid"]
    dated_df = raw_df.withColumn("fecha", to_date(PICKUP))
    return dated_df.groupingSets([[key] for key in keys], *keys).agg(
        expr(f"if(grouping(fecha) = 0, min({PICKUP}), NULL) AS {PICKUP}"),
        expr("count(*) AS filas"),
    )


def raw_summary(raw_df: DataFrame, group_by: Sequence[str | Column] = ()) -> DataFrame:
    """Compute the row count, pickup range and key column null counts, overall or per group."""
    null_counts = [
        expr(f"sum(int({column} IS NULL)) AS {alias}")
        for alias, column in _KEY_COLUMNS.items()
    ]
    grouped = nans_to_nulls(raw_df).groupBy(*group_by)
    return grouped.agg(
        expr("count(*) AS total_filas"), *pickup_range_aggregates(), *null_counts
    )


def combine_summaries(summaries_df: DataFrame) -> DataFrame:
    """Roll up per-group :func:`raw_summary` results into an overall summary."""
    return summaries_df.selectExpr(
        "coalesce(sum(total_filas), 0) AS total_filas",
        "min(fecha_min) AS fecha_min",
        "max(fecha_max) AS fecha_max",
        *(f"sum({name}) AS {name}" for name in _KEY_COLUMNS),
    )


def key_null_counts(raw_df: DataFrame) -> DataFrame:
    """Return one row with the row count (``total``) and null counts for the four key columns."""
    return raw_summary(raw_df).selectExpr("total_filas AS total", *_KEY_COLUMNS)


def raw_monthly_distribution(raw_df: DataFrame) -> DataFrame:
    """Count raw rows per pickup month to reveal missing months and incorrect timestamps."""
    return group_by_pickup_month(raw_df).agg(expr("count(*) AS viajes"))


def table_profile(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return each column's data type and its present and missing (null or NaN) counts per group."""
    columns = [(name, dtype) for name, dtype in df.dtypes if name not in group_by]
    count_exprs = ", ".join(f"count({quoted(name)})" for name, _ in columns)
    totals_df = (
        nans_to_nulls(df)
        .groupBy(*group_by)
        .agg(expr("count(*) AS row_count"), expr(f"array({count_exprs}) AS counts"))
    )
    names, dtypes = zip(*columns, strict=True)
    column_index = col("place")
    return totals_df.selectExpr("*", "posexplode(counts) AS (place, present)").select(
        *group_by,
        lit(list(names))[column_index].alias("column_name"),
        lit(list(dtypes))[column_index].alias("column_type"),
        "row_count",
        expr("row_count - present AS missing"),
        "present",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Count the nulls and NaNs in each column."""
    return table_profile(df).select("column_name", "missing")
