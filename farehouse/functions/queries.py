"""Predefined queries that demonstrate the column functions on all raw trips in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession

from farehouse.functions import labels, numbers, times
from farehouse.operators.dimensions import VENDORS
from farehouse.schemas import DROPOFF, PICKUP
from farehouse.sources.datasets import read_raw_trips


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day of each pickup."""
    return _select_with_pickup(spark, data_dir, **times.date_parts(PICKUP))


def weekday_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup's day of week (0 for Sunday) and a weekend flag."""
    return _select_with_pickup(
        spark,
        data_dir,
        dia_semana=times.weekday(PICKUP),
        es_finde=times.is_weekend(PICKUP),
    )


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day of each pickup's month and of the following month."""
    return _select_with_pickup(
        spark,
        data_dir,
        month_start=times.month_start(PICKUP),
        month_end=times.month_end(PICKUP),
    )


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's wall-clock duration in minutes."""
    return _select_with_pickup(
        spark, data_dir, minutes=times.duration_minutes(PICKUP, DROPOFF)
    )


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each trip's passenger count and rate code to integers, ties to even."""
    column_names = ("passenger_count", "ratecodeid")
    return _select_with_pickup(
        spark, data_dir, **{name: numbers.nearest_int(name) for name in column_names}
    )


def round_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each trip's fare, tip and total to the nearest cent, ties away from zero."""
    column_names = ("fare_amount", "tip_amount", "total_amount")
    return _select_with_pickup(
        spark,
        data_dir,
        **{name: numbers.round_numeric(name, 2) for name in column_names},
    )


def null_conditionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN totals with null and missing airport fees with 0."""
    return _select_with_pickup(
        spark,
        data_dir,
        total_amount=numbers.nan_to_null("total_amount"),
        airport_fee=numbers.missing_to_zero("airport_fee"),
    )


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup month's label and a status message for rows with unknown vendor IDs."""
    orphan_count = f"count_if(vendorid NOT BETWEEN 0 AND {len(VENDORS) - 1})"
    return (
        read_raw_trips(spark, data_dir)
        .groupBy(times.month_start(PICKUP).alias("periodo"))
        .agg(labels.orphan_status(orphan_count).alias("estado"))
        .withColumn("periodo", labels.month_label("periodo"))
    )


def _select_with_pickup(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return read_raw_trips(spark, data_dir).withColumns(columns).select(PICKUP, *columns)
