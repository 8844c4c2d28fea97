"""Spark session setup, shared scratch space and other common job utilities."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.sources.folders import Folder, generate_unique_name

BROADCAST_BYTES = 32 * 1024 * 1024
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_folders: dict[tuple[str, str], Folder] = {}
_scratch_names: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Any classic Spark 4 session also works."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Each task covers only a few months, so partitioned writes can skip the sort.
        "spark.sql.maxConcurrentOutputFileWriters": "16",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("farehouse").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that all executors can access for the lifetime of the application."""
    return _get_scratch_folder(spark).child(generate_unique_name())


def _get_scratch_folder(spark: SparkSession) -> Folder:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _scratch_folders:
        _scratch_folders[cache_key] = Folder.temporary(spark, shared_dir)
    return _scratch_folders[cache_key]


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it is computed only once.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return _write_to_scratch(df, {})


def release(df: DataFrame) -> None:
    """Delete a materialized DataFrame's scratch files after use. No-op for other DataFrames."""
    if name := _scratch_names.pop(df, None):
        _get_scratch_folder(df.sparkSession).retire(name)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, and broadcast it only if its measured size allows.

    A larger DataFrame is returned without a hint, falling back to a shuffle join in which adaptive
    query execution handles skewed keys.
    """
    materialized_df, is_small = materialize_and_measure(df)
    return broadcast(materialized_df) if is_small else materialized_df


def materialize_and_measure(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a DataFrame and return it along with whether it is small enough to broadcast.

    Compression and dictionary encoding are disabled so that the file size approximates the
    in-memory size.
    """
    write_options = {"compression": "none", "parquet.enable.dictionary": "false"}
    materialized_df = _write_to_scratch(df, write_options)
    size_bytes = _get_scratch_folder(df.sparkSession).size(
        _scratch_names[materialized_df]
    )
    return materialized_df, size_bytes <= BROADCAST_BYTES


def _write_to_scratch(df: DataFrame, options: dict[str, str]) -> DataFrame:
    spark = df.sparkSession
    name = generate_unique_name()
    path = _get_scratch_folder(spark).child(name)
    df.write.options(**options).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_names[materialized_df] = name
    return materialized_df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker to read."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run independent Spark actions concurrently and yield their results in input order."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        for future in futures:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)
