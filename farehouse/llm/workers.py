"""Helpers for running this package's Python code on executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from farehouse.runtime import new_scratch_path
from farehouse.sources.folders import Folder

_PACKAGE = "farehouse"
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, once per Spark application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, files(_PACKAGE), _PACKAGE)
        parent, _, unique_id = new_scratch_path(spark).rpartition("/")
        folder = Folder(spark, parent)
        zip_name = f"{_PACKAGE}-{unique_id}.zip"
        folder.add_bytes(zip_name, buffer.getvalue())
        sc.addPyFile(folder.uri(zip_name))
        _shipped_app_ids.add(sc.applicationId)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, path: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def map_batches(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield batches matching ``schema``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Worker processes outlive their tasks and would otherwise retain peak memory indefinitely.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    func: Callable,
    schema: pa.Schema,
    num_partitions: int | None = None,
) -> DataFrame:
    """Like ``map_batches``, but call ``func`` once per key, streaming rows sorted by ``order_by``.

    Keys must not be null. A group is never fully buffered in memory unless ``func`` collects it.
    Set ``num_partitions`` when data size is a poor estimate of compute cost.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch_by_key(batch, keys)
        )
        for _, group in groupby(chunks, lambda chunk: [chunk[key][0] for key in keys]):
            yield from func(group)

    partitioned_df = (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *order_by), process_groups, schema
    )


def _split_batch_by_key(batch: pa.RecordBatch, keys: list[str]) -> list[pa.RecordBatch]:
    run_ends = {
        end
        for key in keys
        for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
    }
    return [batch[start:end] for start, end in pairwise([0, *sorted(run_ends)])]


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[bytes], object],
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes in an Arrow UDF. Nulls are passed as empty bytes."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py() or b"") for value in texts], return_type)

    ship_package(spark)
    return arrow_udf(apply, from_arrow_type(return_type))(text.cast("binary"))
