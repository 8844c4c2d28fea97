"""Predefined streaming queries over the tables in a data directory.

Each streams all available files into a scratch warehouse, awaits termination, and reads the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from farehouse.functions.numbers import sum_of_amounts
from farehouse.operators.profile import (
    group_by_file_month,
    group_by_pickup_month,
    pickup_range_aggregates,
)
from farehouse.schemas import PICKUP
from farehouse.sources.datasets import (
    FEED_TO_RAW_NAMES,
    FEEDS,
    read_table,
    stream_table,
)
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import loading, monitors


def stream_raw_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the three feeds to the raw table and return its profile by file month."""
    warehouse = Warehouse.scratch(spark)
    sources = [
        stream_table(spark, data_dir, feed).withColumnsRenamed(FEED_TO_RAW_NAMES)
        for feed in FEEDS
    ]
    loading.ingest_arrivals(warehouse, sources).awaitTermination()
    return group_by_file_month(warehouse.raw_trips.read()).agg(
        expr("count(*) AS filas"),
        expr(f"count_if({PICKUP} IS NULL) AS nulos_pickup"),
        expr("count_if(airport_fee IS NULL) AS nulos_airport_fee"),
        *pickup_range_aggregates(),
    )


def stream_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and return accepted/rejected counts and revenue per pickup month."""
    warehouse = Warehouse.scratch(spark)
    loading.screen_arrivals(warehouse, _raw(spark, data_dir)).awaitTermination()
    accepted_df = _rows(warehouse, loading.ACCEPTED_TABLE).selectExpr(
        PICKUP, "true AS ok", "total_amount"
    )
    rejected_df = _rows(warehouse, loading.QUARANTINE_TABLE).selectExpr(
        PICKUP, "false", "NULL"
    )
    return group_by_pickup_month(accepted_df.union(rejected_df)).agg(
        expr("count_if(ok) AS accepted"),
        expr("count_if(NOT ok) AS rejected"),
        sum_of_amounts("total_amount").alias("revenue"),
    )


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records across the raw and re-sent files and return daily record counts."""
    warehouse = Warehouse.scratch(spark)
    sources = [_raw(spark, data_dir), stream_table(spark, data_dir, "resent_trips")]
    loading.store_distinct_trips(warehouse, sources).awaitTermination()
    by_day = warehouse.table(loading.DISTINCT_TRIPS_TABLE).read().groupBy("fecha")
    return by_day.agg(expr("count(*) AS records"))


def stream_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the location dimension from incoming rows and return it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.dim_location.overwrite(read_table(spark, data_dir, "stored_locations"))
    loading.track_locations(warehouse, _raw(spark, data_dir)).awaitTermination()
    return warehouse.dim_location.read()


def stream_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the latest delivery for each month and return a monthly summary."""
    warehouse = Warehouse.scratch(spark)
    deliveries_df = stream_table(spark, data_dir, "resent_trips")
    loading.keep_latest_deliveries(warehouse, deliveries_df).awaitTermination()
    return group_by_file_month(_rows(warehouse, loading.LATEST_DELIVERIES_TABLE)).agg(
        expr("max(delivered_at) AS delivered_at"),
        expr("count(*) AS filas"),
        sum_of_amounts("total_amount").alias("billed"),
    )


def stream_zone_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly departures, arrivals and net inflow per location."""
    warehouse = Warehouse.scratch(spark)
    monitors.track_hourly_flow(warehouse, _raw(spark, data_dir)).awaitTermination()
    return _rows(warehouse, monitors.HOURLY_FLOW_TABLE)


def stream_borough_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue per borough in one-hour windows sliding every 15 minutes."""
    warehouse = Warehouse.scratch(spark)
    zones_df = read_table(spark, data_dir, "zone_lookup")
    monitors.track_sliding_revenue(
        warehouse, _raw(spark, data_dir), zones_df
    ).awaitTermination()
    return _rows(warehouse, monitors.SLIDING_REVENUE_TABLE)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of closely spaced pickups per location, such as a crowd leaving a venue."""
    warehouse = Warehouse.scratch(spark)
    monitors.track_busy_spells(warehouse, _raw(spark, data_dir)).awaitTermination()
    return _rows(warehouse, monitors.BUSY_SESSIONS_TABLE)


def stream_reversal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per pair of a charge and a full or partial refund for the same trip."""
    warehouse = Warehouse.scratch(spark)
    monitors.raise_reversal_alerts(warehouse, _raw(spark, data_dir)).awaitTermination()
    return _rows(warehouse, monitors.REVERSAL_ALERTS_TABLE)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "raw_trips")


def _rows(warehouse: Warehouse, table_name: str) -> DataFrame:
    return warehouse.table(table_name).read().drop("fecha", "periodo")
