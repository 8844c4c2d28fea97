"""Compaction of the small files produced by appends and streaming writes."""

import math

from pyspark.sql import DataFrame

from farehouse.runtime import create_local_dataframe, run_concurrently
from farehouse.schemas import BIGINT, TEXT, schema
from farehouse.sources.folders import Folder
from farehouse.sources.tables import Load, Table
from farehouse.sources.warehouse import RAW_TRIPS_TABLE, Warehouse

TARGET_BYTES = 128 * 1024 * 1024

_REPORT_SCHEMA = schema(
    partition=TEXT, files_before=BIGINT, files_after=BIGINT, bytes_before=BIGINT
)


def compact(
    warehouse: Warehouse,
    table_name: str = RAW_TRIPS_TABLE,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Compact partitions whose files average under half of ``target_bytes`` to about that target.

    Each partition is committed separately, so an interrupted run loses no data and the next run
    resumes from there. Table notes, such as stream offsets, are preserved. Replaced files remain
    for active readers until expiry. Returns each partition's file count before and after.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    table = warehouse.table(table_name)
    tag = f"merged{target_bytes}-"
    sizes_before = {
        partition: _get_file_sizes(table, partition)
        for partition in sorted(table.partitions())
    }

    def needs_compaction(partition: str) -> bool:
        # Compacted files may compress to under half the target; the tag prevents recompacting them.
        first_folder, *other_folders = table.folders([partition])
        max_files = math.ceil(2 * sum(sizes_before[partition]) / target_bytes)
        return (bool(other_folders) or tag not in first_folder) and len(
            sizes_before[partition]
        ) > max_files

    def compact_partition(partition: str) -> Load:
        df = table.read([partition])
        num_files = math.ceil(sum(sizes_before[partition]) / target_bytes)
        return table.stage(
            df.coalesce(1) if num_files == 1 else df.repartition(num_files), tag
        )

    to_compact = list(filter(needs_compaction, sizes_before))
    for partition, load in zip(
        to_compact,
        run_concurrently(table.spark, compact_partition, to_compact),
        strict=True,
    ):
        table.publish(load, replacing=[partition])
    report_rows = [
        (partition, len(sizes), len(_get_file_sizes(table, partition)), sum(sizes))
        for partition, sizes in sizes_before.items()
    ]
    return create_local_dataframe(table.spark, report_rows, _REPORT_SCHEMA)


def _get_file_sizes(table: Table, partition: str) -> list[int]:
    folders = (Folder(table.spark, folder) for folder in table.folders([partition]))
    return [size for folder in folders for size in folder.sizes("[!_.]*")]
