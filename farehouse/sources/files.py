"""Helpers for using plain directories as streaming sources and job outputs."""

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from farehouse.sources.folders import RETIRED, Folder, generate_unique_name

_INPUT_PARTITIONS_PER_KEY = 32
# Name prefixes that identify the output of a previous write.
_OUTPUT_NAMES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary", RETIRED)

_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32

_unsorted_writers: Counter[SparkSession] = Counter()
_unsorted_writers_lock = threading.Lock()


def stream_files(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns and a salt ahead of a partitioned write.

    Each salt value covers a fixed number of input partitions and is stable across task retries.
    This bounds the rows per shuffle key, even if all the data is skewed into one month.
    """
    salted_df = df.selectExpr(
        "*", f"spark_partition_id() div {_INPUT_PARTITIONS_PER_KEY} AS _salt"
    )
    return salted_df.hint("rebalance", *map(col, [*partition_by, "_salt"])).drop(
        "_salt"
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so partitioned writes skip the per-task sort.

    A task sorts its remaining rows only if it exceeds ``_MAX_OPEN_FILES`` partitions. Spark reads
    this setting only from the session, so it stays set until the last thread exits the context. An
    existing session setting is left unchanged. Set one explicitly if other partitioned writes run
    concurrently, because a write fails if the setting is unset between planning and execution.
    """
    with _unsorted_writers_lock:
        owns_conf = (
            spark in _unsorted_writers
            or spark.conf.get(_MAX_OPEN_FILES_CONF, None) is None
        )
        if owns_conf:
            spark.conf.set(_MAX_OPEN_FILES_CONF, _MAX_OPEN_FILES)
            _unsorted_writers[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _unsorted_writers_lock:
                _unsorted_writers[spark] -= 1
                if not _unsorted_writers[spark]:
                    del _unsorted_writers[spark]
                    spark.conf.unset(_MAX_OPEN_FILES_CONF)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a Parquet dataset, replacing any previous output."""
    with replacing_output(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)


@contextmanager
def replacing_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces any Spark output at ``path`` on success.

    A failed write leaves the previous output intact. A successful one archives it under
    ``_retired``, which readers skip. Raises ``FileExistsError`` if ``path`` contains anything
    other than Spark output.
    """
    output_dir = Folder(spark, path)
    existing_names = output_dir.names()
    if unexpected_names := [
        name for name in existing_names if not name.startswith(_OUTPUT_NAMES)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is not earlier output"
        )
    output_uri = output_dir.uri("")
    staging_path = f"{output_uri}.{generate_unique_name()}.draft"
    try:
        yield staging_path
    except Exception:
        output_dir.retire(staging_path)
        raise
    if RETIRED in existing_names:
        output_dir.move(RETIRED, f"{staging_path}/{RETIRED}")
    if output_dir.exists():
        output_dir.move(
            output_uri, f"{staging_path}/{RETIRED}/{generate_unique_name()}"
        )
    output_dir.move(staging_path, output_uri)
