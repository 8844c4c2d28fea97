"""Audit log for the raw layer, with one row per run and month."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from farehouse.operators.conform import align_to_schema
from farehouse.operators.ordering import assign_calendar_keys
from farehouse.period import Period
from farehouse.runtime import create_local_dataframe
from farehouse.schemas import BIGINT, INT, LOAD_LOG, schema
from farehouse.sources.monthly import FILE_NOT_FOUND
from farehouse.sources.warehouse import Warehouse


def resolve_run_time(run_at: datetime | None = None) -> datetime:
    """Return ``run_at`` as a naive UTC datetime, defaulting to the current time."""
    timestamp = run_at or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def ingest_report(raw: DataFrame, period: Period) -> DataFrame:
    """Return ``anio``, ``mes``, ``filas`` and ``estado`` per month, based on raw row counts."""
    counts = create_local_dataframe(
        raw.sparkSession,
        [(*month, None) for month in period],
        schema(anio=INT, mes=INT, filas=BIGINT),
    ).union(raw.groupBy("_anio", "_mes").count())
    # Placeholder rows with a null count mark the requested months.
    monthly_counts = counts.groupBy("anio", "mes").agg(
        expr("sum(filas) AS filas"), expr("any(filas IS NULL) AS asked")
    )
    return monthly_counts.filter("asked").selectExpr(
        "anio",
        "mes",
        "coalesce(filas, 0) AS filas",
        f"if(filas IS NULL, 'ERROR: {FILE_NOT_FOUND}', 'OK') AS estado",
    )


def append_load_log(
    warehouse: Warehouse, report: DataFrame, run_at: datetime | None = None
) -> None:
    """Append a run's monthly report to the log, assigning IDs in calendar order after the max ID."""
    log_table = warehouse.load_log
    log_table.create(LOAD_LOG)
    outcomes = report.select("anio", "mes", "filas", "estado")
    entries = assign_calendar_keys(outcomes, "id", log_table.read()).withColumn(
        "ejecutado_en", lit(resolve_run_time(run_at).isoformat())
    )
    log_table.append(align_to_schema(entries, LOAD_LOG))
