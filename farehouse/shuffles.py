"""Shuffle helpers that scale the partition count, rather than partition size, with the input.

Spark sizes shuffle partitions by compressed bytes and caps their number at the session's shuffle
partition setting. Windows and aggregations that keep a row per trip need many times the compressed
size in memory, so they set their partition count explicitly.
"""

import math
from collections.abc import Sequence
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from farehouse.sources.folders import Folder

FILE_BYTES_PER_TASK = 4 * 1024 * 1024
_FILE_SAMPLE_SIZE = 200


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Estimate a partition count from input file sizes, or return None if there are no input files.

    This does not trigger a Spark job. With many files, the mean size is estimated from a sample.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    if not files:
        return None
    sampled_files = map(unquote, files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)])
    total_bytes = len(files) * fmean(
        Folder(spark, file).size(file) for file in sampled_files
    )
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / FILE_BYTES_PER_TASK),
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str | Column], num_partitions: int | None
) -> DataFrame:
    """Repartition rows by key into ``num_partitions`` partitions, or let Spark choose if None."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def group_by_input_partition(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> GroupedData:
    """Group rows by their keys and their input partition ID, added as the ``reader`` column.

    This reduces key skew as Spark's map-side aggregation does, but without holding all the
    distinct keys of an input split in one task's memory.
    """
    keys = [*keys, "reader"]
    return repartition_by_keys(
        rows.withColumn("reader", spark_partition_id()), keys, num_partitions
    ).groupBy(keys)
