"""Built-in queries that round-trip a data directory's tables through the sinks in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.conform import conform_trips, nans_to_nulls
from farehouse.runtime import new_scratch_path, run_concurrently
from farehouse.schemas import RAW
from farehouse.sources.csv_files import read_written_csv, write_csv
from farehouse.sources.datasets import (
    FEED_TO_RAW_NAMES,
    FEEDS,
    read_raw_trips,
    read_table,
)
from farehouse.sources.files import write_parquet
from farehouse.sources.warehouse import Warehouse


def sink_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three feeds to the raw table in one commit and read it back."""
    table = Warehouse.scratch(spark).raw_trips
    feed_dfs = [
        conform_trips(
            read_table(spark, data_dir, feed).withColumnsRenamed(FEED_TO_RAW_NAMES), RAW
        )
        for feed in FEEDS
    ]
    table.publish(*run_concurrently(spark, table.stage, feed_dfs), replacing_all=True)
    return table.read()


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw trips to Parquet and read them back."""
    path = new_scratch_path(spark)
    write_parquet(nans_to_nulls(read_raw_trips(spark, data_dir)), path)
    return spark.read.parquet(path)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw trips to CSV and read them back."""
    path = new_scratch_path(spark)
    write_csv(nans_to_nulls(read_raw_trips(spark, data_dir)), path)
    return read_written_csv(spark, path, RAW)
