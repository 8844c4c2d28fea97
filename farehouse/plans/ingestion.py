"""Ingest monthly source files into the raw layer."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from farehouse import schemas
from farehouse.functions.times import month_start
from farehouse.operators.conform import (
    add_audit_columns,
    conform_trips,
    widen_first_schema,
    with_missing_columns,
)
from farehouse.operators.profile import (
    group_by_file_month,
    group_by_pickup_month,
    combine_summaries,
    raw_summary,
)
from farehouse.period import DEFAULT_PERIOD, Month, Period
from farehouse.plans.load_log import append_load_log, resolve_run_time
from farehouse.runtime import create_local_dataframe, materialize, run_concurrently
from farehouse.sources.monthly import (
    SPARK_ERRORS,
    MonthlyFile,
    describe,
    scan_monthly_parquet,
)
from farehouse.sources.tables import Load, Table
from farehouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_OUTCOMES_SCHEMA = schemas.schema(
    anio=schemas.INT,
    mes=schemas.INT,
    filas=schemas.BIGINT,
    detalle=schemas.TEXT,
    run_number=schemas.INT,
)


@dataclass
class _LoadProgress:
    """Load checkpoint stored in the raw table's notes. A load may span several runs."""

    run_number: int
    run_at: str
    logged: bool = False
    run_by_month: dict[str, int] = field(default_factory=dict)
    error_by_month: dict[str, str] = field(default_factory=dict)
    replaced_table: bool = False
    # Identifies the run's staging folders. Persisted before any of them is written.
    tag: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    @property
    def note(self) -> dict:
        return {"load": asdict(self)}


@dataclass(frozen=True)
class _StagedMonth:
    month: Month
    load: Load | None = None
    error: str | None = None


def read_stored_raw_trips(warehouse: Warehouse) -> DataFrame:
    """Read the raw table, adding nulls for any trip column missing from its first source file."""
    return with_missing_columns(warehouse.raw_trips.read(), schemas.RAW)


def ingest_raw(
    warehouse: Warehouse,
    path_template: str,
    period: Period = DEFAULT_PERIOD,
    resume: bool = False,
    run_at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Load the raw table as in :func:`load_raw_table`, then profile it.

    Returns the ``ingestion``, ``raw_summary`` and ``raw_monthly_distribution`` reports. In the
    first, ``validado`` only indicates that profiling ran; ``estado`` holds each month's status.
    """
    progress = _load_months(warehouse, path_template, period, resume, run_at)
    # A single table scan feeds the load log and both reports.
    group_keys = [
        *schemas.FILE_MONTH_COLUMNS,
        month_start(schemas.PICKUP).alias("month"),
    ]
    summaries = materialize(raw_summary(read_stored_raw_trips(warehouse), group_keys))
    trip_count = expr("sum(total_filas) AS viajes")
    outcomes = _finalize_run(
        warehouse, progress, group_by_file_month(summaries).agg(trip_count)
    )
    profile_reports = warehouse.save_reports(
        raw_summary=lambda: combine_summaries(summaries),
        raw_monthly_distribution=lambda: group_by_pickup_month(summaries, "month").agg(
            trip_count
        ),
    )
    status_sql = "if(detalle IS NULL, 'OK', 'ERROR') AS estado"
    report = outcomes.selectExpr(
        "anio", "mes", "filas", status_sql, "detalle", "true AS validado"
    )
    return {"ingestion": report} | profile_reports


def load_raw_table(
    warehouse: Warehouse,
    path_template: str,
    period: Period = DEFAULT_PERIOD,
    resume: bool = False,
    run_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the raw table with the period's files, without a shuffle, and log the run.

    The first readable file determines the columns. Each month is committed atomically, and a failed
    month does not block the others. The existing table is kept until a non-empty month is staged.
    With ``resume``, months that succeeded in the latest load are skipped. Partial output from a
    failed month or an interrupted run is discarded.

    Returns each month's stored row count, any error in ``detalle``, and the run that processed it.
    """
    return _finalize_run(
        warehouse, _load_months(warehouse, path_template, period, resume, run_at)
    )


def _load_months(
    warehouse: Warehouse,
    path_template: str,
    period: Period,
    resume: bool,
    run_at: datetime | None,
) -> _LoadProgress:
    table = warehouse.raw_trips
    progress = _begin_run(warehouse, resume, resolve_run_time(run_at))
    pending = [month for month in period if str(month) not in progress.run_by_month]
    files = scan_monthly_parquet(warehouse.spark, path_template, pending)
    target_schema = _get_source_schema(table) if progress.replaced_table else None
    with closing(
        _stage_months(table, progress.tag, files, target_schema)
    ) as staged_months:
        for staged in staged_months:
            _publish_month(table, staged, progress)
    table.create(schemas.RAW)
    return progress


def _begin_run(warehouse: Warehouse, resume: bool, run_at: datetime) -> _LoadProgress:
    progress = _LoadProgress(run_number=1, run_at=run_at.isoformat())
    if checkpoint := warehouse.raw_trips.notes().get("load"):
        previous = _LoadProgress(**checkpoint)
        if not previous.logged:
            _finalize_run(warehouse, previous)
        if resume:
            progress.run_number = previous.run_number + 1
            progress.replaced_table = previous.replaced_table
            loaded_months = (
                previous.run_by_month.keys() - previous.error_by_month.keys()
            )
            progress.run_by_month = {
                month: previous.run_by_month[month] for month in loaded_months
            }
    warehouse.raw_trips.publish(notes=progress.note)
    return progress


def _get_source_schema(table: Table) -> StructType:
    return StructType(
        [
            column
            for column in table.schema()
            if column.name not in schemas.FILE_MONTH_COLUMNS
        ]
    )


def _stage_months(
    table: Table, tag: str, files: list[MonthlyFile], layout: StructType | None
) -> Iterator[_StagedMonth]:
    """Stage files sequentially until a readable one sets the schema, then the rest concurrently."""
    pending = list(files)
    while pending and layout is None:
        file_schemas = [file.rows.schema for file in pending if file.error is None]
        candidate_schema = widen_first_schema(file_schemas) if file_schemas else None
        staged = _stage_month(table, tag, candidate_schema, pending.pop(0))
        if staged.error is None:
            layout = candidate_schema
        yield staged
    yield from run_concurrently(
        table.spark, partial(_stage_month, table, tag, layout), pending
    )


def _stage_month(
    table: Table, tag: str, layout: StructType | None, file: MonthlyFile
) -> _StagedMonth:
    if file.error:
        return _StagedMonth(file.month, error=file.error)
    try:
        trips = add_audit_columns(conform_trips(file.rows, layout), file.month)
        return _StagedMonth(file.month, table.stage(trips, tag))
    except SPARK_ERRORS as error:
        return _StagedMonth(file.month, error=describe(error))


def _publish_month(table: Table, staged: _StagedMonth, progress: _LoadProgress) -> None:
    """Publish a month's rows, if any, and mark it as processed in the same commit."""
    logger.info("%s: %s", staged.month, staged.error or "loaded")
    progress.run_by_month[str(staged.month)] = progress.run_number
    if staged.error:
        progress.error_by_month[str(staged.month)] = staged.error
    if staged.error or not staged.load.partitions:
        table.publish(notes=progress.note)
    elif progress.replaced_table:
        table.publish(staged.load, replacing=[staged.month], notes=progress.note)
    else:
        progress.replaced_table = True
        table.publish(
            staged.load, replacing_all=True, notes=progress.note | {"deliveries": []}
        )


def _finalize_run(
    warehouse: Warehouse,
    progress: _LoadProgress,
    monthly_counts: DataFrame | None = None,
) -> DataFrame:
    """Discard a run's uncommitted output, log its months and return outcomes for the whole load.

    The next run finalizes an interrupted one. Pass ``monthly_counts`` to reuse precomputed row
    counts per file month.
    """
    table = warehouse.raw_trips
    table.discard(progress.tag)
    counts = []
    if progress.replaced_table:
        counts = (
            group_by_file_month(table.read()).count()
            if monthly_counts is None
            else monthly_counts
        ).collect()
    count_by_month = {
        str(Month(year, month)): row_count for year, month, row_count in counts
    }
    outcome_rows = [
        (
            *Month.parse(month),
            count_by_month.get(month, 0),
            progress.error_by_month.get(month),
            run_number,
        )
        for month, run_number in sorted(progress.run_by_month.items())
    ]
    outcomes = create_local_dataframe(warehouse.spark, outcome_rows, _OUTCOMES_SCHEMA)
    report = outcomes.filter(f"run_number = {progress.run_number}").selectExpr(
        "*", "coalesce('ERROR: ' || detalle, 'OK') AS estado"
    )
    append_load_log(warehouse, report, datetime.fromisoformat(progress.run_at))
    progress.logged = True
    table.publish(notes=progress.note)
    return outcomes
