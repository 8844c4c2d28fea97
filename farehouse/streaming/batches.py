"""Exactly-once writes of streaming micro-batches to warehouse tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.labels import month_label
from farehouse.schemas import DATE, TEXT, schema, get_column_types
from farehouse.sources.files import repartition_for_write
from farehouse.sources.tables import Load, Partition, Table
from farehouse.sources.warehouse import FACT_PARTITION_COLUMNS, Warehouse

NULL_MONTH_PARTITION = "none"
# Readers of a streaming table have this many batches to finish before replaced files can expire.
KEPT_VERSIONS = 10


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a restart, Spark may replay the last one with the same batch ID."""

    rows: DataFrame
    stream: str
    checkpoint_id: str
    number: int

    def publish(
        self,
        table: Table,
        *loads: Load,
        replacing: Iterable[Partition] = (),
        notes: dict | None = None,
    ) -> None:
        """Atomically publish this batch's changes and its commit marker to a table.

        Old versions are expired periodically, so neither storage use nor the cost of finding the
        latest version grows with the number of batches.
        """
        commit_marker = {f"stream:{self.stream}": [self.checkpoint_id, self.number]}
        table.publish(*loads, replacing=replacing, notes=commit_marker | (notes or {}))
        if (self.number + 1) % KEPT_VERSIONS == 0:
            table.expire(KEPT_VERSIONS)

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch has yet to be committed to the table.

        Raises ``RuntimeError`` on a checkpoint mismatch, since the batch IDs are not comparable.
        """
        checkpoint_id, last_id = table.notes().get(
            f"stream:{self.stream}", [self.checkpoint_id, -1]
        )
        if checkpoint_id != self.checkpoint_id:
            raise RuntimeError(
                f"stream {self.stream} has lost the checkpoint of {table.name}"
            )
        return last_id < self.number


def start_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    process_batch: Callable[[Batch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the named stream, calling ``process_batch`` on each micro-batch.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``"5 minutes"``. Its checkpoint is stored in the warehouse, alongside the tables whose
    commit markers reference it.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkpoint_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(Batch(batch_df, name, checkpoint_id, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", warehouse.root.child(f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )


def get_or_create_daily_table(
    warehouse: Warehouse, name: str, columns: DataFrame
) -> Table:
    """Get or create a table with the schema of ``columns``, partitioned by day (``fecha``)."""
    table = warehouse.table(name, ["fecha"])
    table.create(schema(**get_column_types(columns.schema), fecha=DATE))
    return table


def stage_by_day(table: Table, agg_df: DataFrame, ts_col: str) -> Load:
    """Stage aggregates as one file per day, its size bounded by the locations and time buckets."""
    n_tasks = agg_df.sparkSession.sparkContext.defaultParallelism
    return table.stage(
        agg_df.withColumn("fecha", to_date(ts_col)).repartition(n_tasks, "fecha")
    )


def get_or_create_monthly_table(
    warehouse: Warehouse, name: str, columns: DataFrame
) -> Table:
    """Get or create a table with the schema of ``columns``, partitioned by month.

    The table also has the ``fecha`` and ``periodo`` columns added by :func:`stage_by_month`.
    """
    table = warehouse.table(name, FACT_PARTITION_COLUMNS)
    table.create(schema(**get_column_types(columns.schema), fecha=DATE, periodo=TEXT))
    return table


def stage_by_month(table: Table, rows: DataFrame, ts_col: str) -> Load:
    """Stage rows in evenly sized files, partitioned by the month (``periodo``) of ``ts_col``.

    Rows are sorted by day (``fecha``) to enable data skipping when scanning only a few days.
    """
    month = coalesce(month_label(ts_col), lit(NULL_MONTH_PARTITION))
    dated_df = rows.withColumns({"fecha": to_date(ts_col), "periodo": month})
    rebalanced_df = repartition_for_write(dated_df, FACT_PARTITION_COLUMNS)
    return table.stage(rebalanced_df.sortWithinPartitions("periodo", "fecha"))


def stage_new_rows(table: Table, rows: DataFrame, ts_col: str) -> list[Load]:
    """Stage the rows that are not yet in the table. The input must already be deduplicated."""
    incoming = stage_by_month(table, rows, ts_col)
    existing_months = incoming.partitions & table.partitions()
    if not existing_months:
        return [incoming]
    new_df = (
        incoming.only(existing_months)
        .read()
        .subtract(read_overlapping_days(table, incoming))
    )
    return [incoming.without(existing_months), stage_by_month(table, new_df, ts_col)]


def read_overlapping_days(table: Table, *loads: Load) -> DataFrame:
    """Read the published rows whose date appears in the staged loads, using a null-safe match."""
    months = table.partitions() & {month for load in loads for month in load.partitions}
    existing_df = table.read(months)
    if not months:
        return existing_df
    staged_df = reduce(DataFrame.union, (load.only(months).read() for load in loads))
    # Small enough to broadcast: at most one row per calendar day.
    days_df = broadcast(staged_df.selectExpr("fecha AS day").distinct())
    return existing_df.join(days_df, expr("fecha <=> day"), "left_semi")
