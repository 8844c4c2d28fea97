"""Predefined audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.audits import fares, loads, records
from farehouse.period import DEFAULT_PERIOD
from farehouse.sources.datasets import read_raw_trips, read_table, read_valid_trips


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per monthly file that fail each quality rule, and that fail only that rule."""
    return loads.rule_failure_counts(read_raw_trips(spark, data_dir))


def file_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many months late each file's trips arrive, to size the reload lookback window."""
    return loads.file_lateness(read_raw_trips(spark, data_dir))


def load_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's latest audit log entry against the raw table."""
    load_log = read_table(spark, data_dir, "load_log")
    return loads.load_log_reconciliation(load_log, read_raw_trips(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns kept, cast, dropped or null-filled to match the first file's schema."""
    return loads.schema_drift_report(read_table(spark, data_dir, "file_columns"))


def resent_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unchanged, changed, removed and added rows in each redelivered file."""
    resent_trips = read_table(spark, data_dir, "resent_trips")
    return loads.resent_file_diff(read_raw_trips(spark, data_dir), resent_trips)


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor feed gaps longer than six hours, which suggest outages or missing files."""
    return loads.vendor_feed_gaps(read_raw_trips(spark, data_dir))


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips whose total differs from fare plus charges, by month and vendor."""
    return records.charge_reconciliation(read_valid_trips(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the charges they reverse."""
    return records.reversal_matching(read_raw_trips(spark, data_dir))


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate trips with pickup timestamps up to one minute apart."""
    return records.near_duplicate_trips(read_valid_trips(spark, data_dir))


def fare_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly fare distribution drift against the first year of the period."""
    trips = read_valid_trips(spark, data_dir)
    return fares.fare_distribution_drift(trips, DEFAULT_PERIOD.first.year)


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose fare is an outlier for their route."""
    return fares.route_fare_outliers(read_valid_trips(spark, data_dir))


def route_fare_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's plausible fare range by iteratively removing outliers."""
    return fares.route_fare_clipping(read_valid_trips(spark, data_dir))
