"""A warehouse of tables organized into layers under one root directory."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.functions.labels import quoted
from farehouse.runtime import new_scratch_path, run_concurrently
from farehouse.schemas import FILE_MONTH_COLUMNS
from farehouse.sources.folders import RETIRED, Folder
from farehouse.sources.tables import Load, Table

RAW_TRIPS_TABLE = "raw.viajes_taxi_amarillo"
LOAD_LOG_TABLE = "raw.log_carga"
FACT_TABLE = "clean.fact_viajes"
FACT_PARTITION_COLUMNS = ("periodo",)
PUBLISHED = "published"

_PARTITION_COLUMNS = {
    RAW_TRIPS_TABLE: FILE_MONTH_COLUMNS,
    FACT_TABLE: FACT_PARTITION_COLUMNS,
}


def published_relative_path(table: Table) -> str:
    """Return the warehouse-relative path of a table's plain Parquet copy, which may not exist."""
    return f"{PUBLISHED}/{table.name.replace('.', '/')}"


class Warehouse:
    """The tables under ``location``, which may be any path or URI that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application exits."""
        return cls(spark, new_scratch_path(spark))

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        if not re.fullmatch(r"\w+\.\w+", name):
            raise ValueError(f"a table name has the form layer.table, unlike {name!r}")
        return Table(
            self.spark, self.root, name, _PARTITION_COLUMNS.get(name, partition_by)
        )

    @property
    def raw_trips(self) -> Table:
        return self.table(RAW_TRIPS_TABLE)

    @property
    def load_log(self) -> Table:
        return self.table(LOAD_LOG_TABLE)

    @property
    def fact(self) -> Table:
        return self.table(FACT_TABLE)

    @property
    def dim_fecha(self) -> Table:
        return self.table("clean.dim_fecha")

    @property
    def dim_location(self) -> Table:
        return self.table("clean.dim_location")

    def tables(self) -> list[Table]:
        identifiers = [path.split("/")[:2] for path in self.root.find("*/*/_versions")]
        return list(
            filter(Table.exists, (self.table(".".join(parts)) for parts in identifiers))
        )

    def create_layer_tables(
        self,
        layer: str,
        schemas: Mapping[str, StructType],
        replace_existing: bool = False,
    ) -> None:
        """Create a layer's empty tables, keeping existing ones unless ``replace_existing``."""
        for name, schema in schemas.items():
            self.table(f"{layer}.{name}").create(schema, replace_existing)

    def adopt_raw_trips(self, source: str) -> None:
        """Register Parquet trips partitioned by file month as the raw table, without copying.

        ``source`` is a directory path or the name of an external table in the session catalog.
        An external table is dropped from the catalog afterwards.
        """
        if "/" in source:
            self.raw_trips.adopt(source, self.spark.read.parquet(source).schema)
            return
        details = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [source]
        ).first()[0]
        metadata = json.loads(details)
        if (metadata["type"], metadata.get("provider")) != ("EXTERNAL", "parquet"):
            raise ValueError(
                f"{source} must be an external Parquet table, whose files outlive it"
            )
        self.raw_trips.adopt(metadata["location"], self.spark.table(source).schema)
        self.spark.sql("DROP TABLE IDENTIFIER(?)", [source])

    def replace_star(
        self, dimension_loads: Sequence[Load], fact_load: Load, notes: dict
    ) -> None:
        """Replace the star schema's dimension and fact tables with staged loads.

        Keys may be reassigned, so readers must never see old facts with new dimensions. The fact
        table is truncated first, in the commit that records all loads for :meth:`finish_rebuild`.
        """
        loads = [*dimension_loads, fact_load]
        pending = [
            [load.table.name, load.schema.jsonValue(), load.folders] for load in loads
        ]
        self.fact.publish(
            replacing=self.fact.partitions(), notes=notes | {"rebuild": pending}
        )
        self.finish_rebuild()

    def finish_rebuild(self) -> None:
        """Publish any pending star schema loads, such as those left by an interrupted rebuild."""
        for name, schema, folders in self.fact.notes().get("rebuild") or []:
            table = self.table(name)
            load = Load(table, StructType.fromJson(schema), folders)
            table.publish(
                load,
                replacing_all=True,
                notes={"rebuild": None} if name == FACT_TABLE else {},
            )

    def save_reports(self, **reports: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Run small reports concurrently, writing one sorted file each to the ``reports`` layer."""

        def save_report(name: str) -> DataFrame:
            table = self.table(f"reports.{name}")
            report_df = reports[name]()
            table.overwrite(
                report_df.coalesce(1).sortWithinPartitions(report_df.columns)
            )
            return table.read()

        return dict(
            zip(
                reports, run_concurrently(self.spark, save_report, reports), strict=True
            )
        )

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL in which tables go by their names, such as ``clean.fact_viajes``.

        The tables that it mentions become views of those names in the session's catalog. The view
        of a published table is then pointed back at its copy, which follows later loads.
        """
        sql_lower = query.lower()
        referenced = [
            t for t in self.tables() if t.name.partition(".")[2].lower() in sql_lower
        ]
        for table in referenced:
            self._define_view(table, _build_load_from_clauses(table))
        try:
            return self.spark.sql(query)
        finally:
            self.define_views_of_copies(referenced)

    def define_views_of_copies(self, tables: Sequence[Table]) -> None:
        """Point each table's catalog view at its published Parquet copy, if it has one."""
        for table in tables:
            if self.root.find(published_path := published_relative_path(table)):
                self._define_view(
                    table, [f"parquet.{quoted(self.root.uri(published_path))}"]
                )

    def expire(self, keep_versions: int = 1) -> None:
        """Run :meth:`Table.expire` on every table. Must not run concurrently with writers."""
        self.finish_rebuild()
        for table in self.tables():
            table.expire(keep_versions)

    def unused_folders(self) -> list[str]:
        """List replaced, unpublished or retired directories, safe to delete while no job runs."""
        pending = self.fact.notes().get("rebuild") or []
        in_use = {
            self.root.child(path)
            for *_, folders in pending
            for path in folders.values()
        }
        unused = (
            set(table.written_folders()) - set(table.folders())
            for table in self.tables()
        )
        return sorted(
            set(map(self.root.child, self.root.find(RETIRED))).union(*unused) - in_use
        )

    def _define_view(self, table: Table, sources: Sequence[str]) -> None:
        """Create or replace a table's view as a union of FROM clauses, cast to its schema."""
        layer, name = map(quoted, table.name.split("."))
        columns = [
            (quoted(field.name), field.dataType.simpleString())
            for field in table.schema()
        ]
        casts = ", ".join(
            f"cast({column} AS {dtype}) AS {column}" for column, dtype in columns
        )
        empty_src = f"(SELECT {', '.join(f'NULL AS {column}' for column, _ in columns)}) WHERE false"
        query = " UNION ALL ".join(
            f"SELECT {casts} FROM {src}" for src in sources or [empty_src]
        )
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {query}")


def _build_load_from_clauses(table: Table) -> list[str]:
    """Build a FROM clause that supports partition pruning for each load in the current version."""
    predicates_by_load = defaultdict(list)
    for folder in table.folders():
        load_dir, *segments = folder.rsplit("/", len(table.partition_by))
        predicates = [
            "string({}) = '{}'".format(*segment.split("=")) for segment in segments
        ]
        predicates_by_load[load_dir].append(" AND ".join(predicates) or "true")
    return [
        f"parquet.{quoted(load_dir)} WHERE {' OR '.join(predicates)}"
        for load_dir, predicates in predicates_by_load.items()
    ]
