"""Versioned Parquet tables with atomic commits.

Spark's overwrite deletes before it writes, so a failed job can leave a partial month. Here a job
first *stages* its rows in a new directory, optionally audits them, and then *publishes* a small
JSON version file that lists the directories to read::

    clean/fact_viajes/_load=l3f9c/periodo=2024-01/part-00000.parquet
    clean/fact_viajes/_versions/0000000007.json

Each version also stores metadata (``notes``), such as the months a load has completed or the last
batch a stream has applied, so it is committed atomically with the data. Replaced data is retained
until :meth:`Table.expire`, so active readers are unaffected. A table supports one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.runtime import create_local_dataframe
from farehouse.sources.files import unsorted_writes
from farehouse.sources.folders import Folder, generate_unique_name

# A partition name is its values joined with slashes: "2024-01" or "2024/1". Arguments may also be
# tuples of values. An unpartitioned table has the single partition "".
Partition = str | tuple

_LOAD = "_load"


def _names(partitions: Iterable[Partition]) -> set[str]:
    return {
        spec if isinstance(spec, str) else "/".join(map(str, spec))
        for spec in partitions
    }


def _get_partition_folders(
    version: dict, partitions: Iterable[Partition] | None = None
) -> list[str]:
    partition_names = (
        version["folders"] if partitions is None else sorted(_names(partitions))
    )
    return [
        folder
        for name in partition_names
        for folder in version["folders"].get(name, [])
    ]


@dataclass(frozen=True)
class Load:
    """Staged data that is not yet visible to readers of the table."""

    table: "Table"
    schema: StructType
    folders: dict[str, str]

    @property
    def partitions(self) -> set[str]:
        return set(self.folders)

    def only(self, partitions: Iterable[Partition]) -> "Load":
        selected_names = _names(partitions) & self.partitions
        return replace(
            self, folders={name: self.folders[name] for name in sorted(selected_names)}
        )

    def without(self, partitions: Iterable[Partition]) -> "Load":
        return self.only(self.partitions - _names(partitions))

    def read(self) -> DataFrame:
        return _scan(self.table, self.folders.values(), self.schema)

    def discard(self) -> None:
        """Delete the staged data without publishing it."""
        for folder in self.folders.values():
            self.table.root.retire(folder)


class Table:
    """A handle to the table ``layer.name`` under a root directory. The table need not exist yet.

    ``partition_by`` defaults to the stored table's partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        name: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.name = name
        self._home = name.replace(".", "/")
        self._declared_partition_by = list(partition_by)

    @cached_property
    def partition_by(self) -> list[str]:
        return self._declared_partition_by or self._version()["partition_by"]

    def exists(self) -> bool:
        return self._version()["schema"] is not None

    def schema(self) -> StructType:
        return self._schema(self._version())

    def notes(self) -> dict:
        return self._version()["notes"]

    def partitions(self) -> set[str]:
        return set(self._version()["folders"])

    def folders(self, partitions: Iterable[Partition] | None = None) -> list[str]:
        """Return the current version's data directories, optionally limited to ``partitions``."""
        return [
            self.root.child(folder)
            for folder in _get_partition_folders(self._version(), partitions)
        ]

    def written_folders(self) -> list[str]:
        """Return all directories staged for this table, published or not."""
        staged_folders = self.root.find(self._pattern(f"{self._home}/{_LOAD}=*"))
        return [self.root.child(folder) for folder in staged_folders]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits are not visible."""
        version = self._version()
        return _scan(
            self, _get_partition_folders(version, partitions), self._schema(version)
        )

    def stage(self, df: DataFrame, tag: str = "") -> Load:
        """Write a DataFrame without publishing it. ``tag`` prefixes the load ID in its path."""
        load_dir = f"{self._home}/{_LOAD}=l{tag}{generate_unique_name()}"
        with unsorted_writes(df.sparkSession):
            df.write.partitionBy(self.partition_by).parquet(self.root.child(load_dir))
        folders = self.root.find(self._pattern(load_dir))
        return Load(
            self, df.schema, {self._partition_of(folder): folder for folder in folders}
        )

    def publish(
        self,
        *loads: Load,
        replacing: Iterable[Partition] = (),
        replacing_all: bool = False,
        notes: dict | None = None,
    ) -> None:
        """Atomically drop the replaced partitions, add staged loads and update the metadata."""
        version = self._version()
        if loads and (replacing_all or version["schema"] is None):
            version |= self._empty(loads[0].schema)
        for name in _names(replacing):
            version["folders"].pop(name, None)
        for load in loads:
            self._require_layout(version, load.schema)
            for name, folder in load.folders.items():
                version["folders"].setdefault(name, []).append(folder)
        version["notes"].update(notes or {})
        self._commit(version)

    def create(self, schema: StructType, replace_existing: bool = False) -> None:
        """Create an empty table with ``schema`` if it is missing or ``replace_existing`` is set."""
        version = self._version()
        if replace_existing or version["schema"] is None:
            self._commit(version | self._empty(schema) | {"notes": {}})

    def overwrite(self, df: DataFrame, notes: dict | None = None) -> None:
        self.publish(self.stage(df), replacing_all=True, notes=notes)

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        self.publish(self.stage(df), notes=notes)

    def expire(self, keep_versions: int = 1) -> None:
        """Retire all but the latest versions, plus any staged directories they do not reference.

        With one version left, the table directory can be read correctly as plain Parquet. Readers
        of older versions must have finished. Adopted external directories are never modified.
        """
        if keep_versions < 1:
            raise ValueError("the current version cannot be expired")
        version_files = self._version_files()
        self._retire_unlisted(
            map(self._read_version, version_files[-keep_versions:]), tag=""
        )
        for version_file in version_files[:-keep_versions]:
            self.root.retire(
                version_file, self._read_version(version_file).get("name", "")
            )

    def discard(self, tag: str) -> None:
        """Retire unpublished data staged under ``tag``, including partial writes."""
        self._retire_unlisted([self._version()], tag)

    def adopt(self, location: str, schema: StructType) -> None:
        """Register a Parquet dataset in place as this table. Partition columns must match."""
        if self.exists():
            raise FileExistsError(f"table {self.name} already exists")
        dataset = Folder(self.spark, location)
        partition_dirs = dataset.find(self._pattern())
        if (
            not partition_dirs
            and not self.spark.read.schema(schema).parquet(location).isEmpty()
        ):
            raise ValueError(
                f"{location} is not partitioned by {', '.join(self.partition_by)}"
            )
        folders = {
            self._partition_of(folder): dataset.uri(folder) for folder in partition_dirs
        }
        self.publish(Load(self, schema, folders))

    def _empty(self, schema: StructType) -> dict:
        return {
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": {},
        }

    def _version_files(self) -> list[str]:
        return self.root.find(f"{self._home}/_versions/*.json")

    def _read_version(self, version_file: str) -> dict:
        return json.loads(self.root.read_text(version_file))

    def _version(self) -> dict:
        if version_files := self._version_files():
            return self._read_version(version_files[-1])
        return {
            "number": 0,
            "schema": None,
            "partition_by": [],
            "folders": {},
            "notes": {},
        }

    def _commit(self, version: dict) -> None:
        next_number = version["number"] + 1
        version_json = json.dumps(
            version | {"number": next_number, "name": generate_unique_name()}
        )
        self.root.add_text(
            f"{self._home}/_versions/{next_number:010d}.json", version_json
        )

    def _retire_unlisted(self, versions: Iterable[dict], tag: str) -> None:
        live_dirs = {
            folder for version in versions for folder in _get_partition_folders(version)
        }
        load_glob = f"{self._home}/{_LOAD}=l{tag}*"
        live_loads = {
            "/".join(path.split("/")[: load_glob.count("/") + 1]) for path in live_dirs
        }
        for load_dir in set(self.root.find(load_glob)) - live_loads:
            self.root.retire(load_dir)
        for folder in (
            set(self.root.find(self._pattern(load_glob))) - live_dirs - live_loads
        ):
            self.root.retire(folder)

    def _schema(self, version: dict) -> StructType:
        if version["schema"] is None:
            raise LookupError(f"there is no table {self.name} in {self.root.path}")
        return StructType.fromJson(version["schema"])

    def _require_layout(self, version: dict, schema: StructType) -> None:
        expected = (self._schema(version).simpleString(), version["partition_by"])
        actual = (schema.simpleString(), self.partition_by)
        if expected != actual:
            raise ValueError(f"{self.name}: layout {actual} does not match {expected}")

    def _pattern(self, *parents: str) -> str:
        return "/".join([*parents, *(f"{column}=*" for column in self.partition_by)])

    def _partition_of(self, folder: str) -> str:
        _, *segments = f"/{folder}".rsplit("/", len(self.partition_by))
        return "/".join(segment.partition("=")[2] for segment in segments)


def _scan(table: Table, folders: Iterable[str], schema: StructType) -> DataFrame:
    """Read all loads in one scan and union it with a separate scan of any adopted directories."""
    paths_by_base = defaultdict(list)
    for folder in folders:
        load_dir = folder.rsplit("/", len(table.partition_by))[0]
        paths_by_base[load_dir.partition(f"/{_LOAD}=")[0]].append(
            table.root.child(folder)
        )
    if not paths_by_base:
        return create_local_dataframe(table.spark, [], schema)
    scans = [
        table.spark.read.schema(schema)
        .option("basePath", table.root.child(base))
        .parquet(*paths)
        for base, paths in paths_by_base.items()
    ]
    return reduce(DataFrame.union, (scan.to(schema.toNullable()) for scan in scans))
