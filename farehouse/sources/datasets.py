"""Readers for data directories, the built-in queries' input of one ``<table>.parquet`` per table.

A warehouse can also serve as a data directory: reads fall back to its tables for missing files.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from farehouse import schemas
from farehouse.operators.rules import prepare_valid_trips
from farehouse.sources.csv_files import parse_csv_lines
from farehouse.sources.files import stream_files
from farehouse.sources.warehouse import LOAD_LOG_TABLE, RAW_TRIPS_TABLE, Warehouse

# One feed per source file layout. file_year and file_month identify each row's source file.
FEEDS = ("feed_a", "feed_b", "feed_c")
FEED_TO_RAW_NAMES = {"file_year": "_anio", "file_month": "_mes"}

_SCHEMAS = {
    "raw_trips": schemas.RAW,
    "resent_trips": schemas.DELIVERY,
    "load_log": schemas.LOAD_LOG,
    "zone_lookup": schemas.ZONE_LOOKUP,
    "stored_locations": schemas.DIM_LOCATION,
}
_WAREHOUSE_TABLE_NAMES = {
    "raw_trips": RAW_TRIPS_TABLE,
    "load_log": LOAD_LOG_TABLE,
    "stored_dates": "clean.dim_fecha",
    "stored_locations": "clean.dim_location",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory, skipping the inference job if its schema is known."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    try:
        return reader.parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if (
            error.getCondition() != "PATH_NOT_FOUND"
            or name not in _WAREHOUSE_TABLE_NAMES
        ):
            raise
        table = Warehouse(spark, data_dir).table(_WAREHOUSE_TABLE_NAMES[name])
        if not table.exists():
            raise
    return table.read().to(_SCHEMAS[name]) if name in _SCHEMAS else table.read()


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips from a data directory."""
    return read_table(spark, data_dir, "raw_trips")


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid trips from a data directory, prepared for analysis."""
    return prepare_valid_trips(read_raw_trips(spark, data_dir))


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the passenger CSV lines in a data directory into typed records."""
    lines_df = read_table(spark, data_dir, "passenger_csv").select("line_text")
    return parse_csv_lines(lines_df, schemas.PASSENGER, "PassengerId")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory as a stream."""
    schema = read_table(spark, data_dir, name).schema
    # The streaming file source rejects a single-file path but accepts a glob matching only it.
    return stream_files(spark, f"{data_dir}/{{{name}}}.parquet", schema)
