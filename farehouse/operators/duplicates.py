"""Deduplicate records and select the latest delivery of each monthly file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.operators.conform import align_to_schema
from farehouse.schemas import FILE_MONTH_COLUMNS, RAW, TRIP


def distinct_trips(raw_df: DataFrame) -> DataFrame:
    """Select and deduplicate the trip columns. NaN is treated as null, and nulls compare equal."""
    return align_to_schema(raw_df, TRIP).distinct()


def drop_duplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Deduplicate like :func:`distinct_trips`, adding the earliest file month and ``copies``."""
    # Pack year and month into one sortable integer, since min() on a struct would force a sort.
    file_month = "shiftleft(bigint(_anio), 32) + (_mes + 2147483648)"
    grouped = align_to_schema(raw_df, RAW).groupBy(*TRIP.names)
    deduplicated_df = grouped.agg(
        expr(f"min({file_month}) AS file"), expr("count(*) AS copies")
    )
    return deduplicated_df.selectExpr(
        *TRIP.names,
        "int(shiftright(file, 32)) AS _anio",
        "int((file & 4294967295) - 2147483648) AS _mes",
        "copies",
    )


def union_distinct(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two DataFrames by column position and drop duplicates."""
    return left_df.union(right_df).distinct()


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest ``delivered_at`` and that delivery's row count for each file month."""
    counts_df = deliveries_df.groupBy(*FILE_MONTH_COLUMNS, "delivered_at").count()
    return counts_df.groupBy(*FILE_MONTH_COLUMNS).agg(
        expr("max(delivered_at) AS delivered_at"),
        expr("max_by(count, delivered_at) AS filas"),
    )


def filter_by_deliveries(deliveries_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep rows whose file month and ``delivered_at`` match a delivery in ``selected_df``."""
    matched_df = deliveries_df.join(
        selected_df, [*FILE_MONTH_COLUMNS, "delivered_at"], "left_semi"
    )
    return matched_df.select(deliveries_df.columns)
