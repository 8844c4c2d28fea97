"""Publish warehouse tables as plain Parquet, for tools that cannot read versioned tables.

``published/<layer>/<table>`` is an ordinary Parquet dataset that holds exactly the current rows,
and ``<layer>.<table>`` is a view of it in the session's catalog. Each monthly partition records its
source loads, so republishing rewrites only the partitions that have changed. A partition is written
to a staging directory and then swapped in: a reader may miss it during the swap, but never sees
partial or duplicate data.
"""

import json
from collections.abc import Iterable

from pyspark.sql.functions import col

from farehouse.runtime import run_concurrently
from farehouse.schemas import CLEAN_LAYER
from farehouse.sources.files import unsorted_writes
from farehouse.sources.folders import generate_unique_name
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import (
    PUBLISHED,
    RAW_TRIPS_TABLE,
    Warehouse,
    published_relative_path,
)

PUBLISHED_TABLES = (RAW_TRIPS_TABLE, *(f"clean.{name}" for name in CLEAN_LAYER))

_DRAFTS, _LABEL = "_publishing", "_copy.json"
_ROOT_PATH = ""


def published_folder(table: Table) -> str:
    """Return the path of a table's published copy, which is stable across loads."""
    return table.root.child(published_relative_path(table))


def is_published(warehouse: Warehouse) -> bool:
    return bool(warehouse.root.find(PUBLISHED))


def publish_tables(
    warehouse: Warehouse, table_names: Iterable[str] = PUBLISHED_TABLES
) -> list[Table]:
    """Sync the published copies and views of the named tables that exist, and return those tables.

    A view lists its files on every query, so any session sees later loads without a refresh.
    """
    warehouse.finish_rebuild()
    tables = list(filter(Table.exists, map(warehouse.table, table_names)))
    list(run_concurrently(warehouse.spark, _sync_published_copy, tables))
    warehouse.define_views_of_copies(tables)
    return tables


def _sync_published_copy(table: Table) -> None:
    """Replace changed partitions, or the whole copy if it is unpartitioned or its schema changed."""
    root = table.root
    target_dir = published_relative_path(table)
    partitions = {
        _get_partition_path(table, name): name
        for name in table.partitions()
        if table.partition_by
    }
    expected = {path: table.folders([name]) for path, name in partitions.items()}
    expected[_ROOT_PATH] = [
        table.schema().simpleString(),
        "by month" if partitions else table.folders(),
    ]
    published = _read_publish_metadata(table)
    up_to_date = {
        path
        for path, metadata in published.items()
        if metadata["source"] == expected.get(path)
    }
    if _ROOT_PATH not in up_to_date:
        up_to_date = set()

    staging_dir = f"{_DRAFTS}/{generate_unique_name()}"
    to_write = sorted(expected.keys() - up_to_date)
    if to_write:
        _write_partitions(
            table,
            None if _ROOT_PATH in to_write else [partitions[path] for path in to_write],
            staging_dir,
        )
    for path in to_write:
        metadata = json.dumps({"source": expected[path], "draft": staging_dir})
        root.add_text(f"{staging_dir}{path}/{_LABEL}", metadata)
    # Retire partitions before their parent directory, each under the name of the run that wrote it.
    for path in sorted((published.keys() | expected.keys()) - up_to_date, reverse=True):
        if path in published:
            root.retire(target_dir + path, published[path]["draft"])
        if path in to_write and (path == _ROOT_PATH or _ROOT_PATH not in to_write):
            root.move(staging_dir + path, target_dir + path)
    root.retire(staging_dir)


def _write_partitions(
    table: Table, partitions: list[str] | None, output_dir: str
) -> None:
    # An empty table is written unpartitioned, which produces one file that preserves its schema.
    column_mapping = _get_partition_column_mapping(table) if table.partitions() else {}
    df = table.read(partitions).withColumns(
        {new: col(old) for new, old in column_mapping.items()}
    )
    with unsorted_writes(table.spark):
        df.write.partitionBy(*column_mapping).parquet(table.root.child(output_dir))


def _read_publish_metadata(table: Table) -> dict[str, dict]:
    """Read a published copy's table-level and partition-level metadata, keyed by relative path."""
    target_dir = published_relative_path(table)
    patterns = {
        f"{target_dir}/{_LABEL}",
        f"{target_dir}{'/*=*' * len(table.partition_by)}/{_LABEL}",
    }
    return {
        file.removeprefix(target_dir).removesuffix(f"/{_LABEL}"): json.loads(
            table.root.read_text(file)
        )
        for pattern in patterns
        for file in table.root.find(pattern)
    }


def _get_partition_column_mapping(table: Table) -> dict[str, str]:
    """Map each published partition column to its source column in the table.

    Most readers skip directories that start with an underscore, so ``_anio`` stays in the data
    files and its partition column is named ``file_anio``.
    """
    return {
        f"file{name}" if name.startswith("_") else name: name
        for name in table.partition_by
    }


def _get_partition_path(table: Table, partition: str) -> str:
    segments = zip(
        _get_partition_column_mapping(table), partition.split("/"), strict=True
    )
    return "".join(f"/{column}={value}" for column, value in segments)
