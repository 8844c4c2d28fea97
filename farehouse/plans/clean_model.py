"""Load the star schema from the raw layer.

A rebuild scans the raw data three times: once for a three-column profile that feeds the dimensions
and the retention report, once for on-time rows, and once for late-arriving rows.
"""

import logging
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from farehouse.operators import reports
from farehouse.operators.constraints import count_key_violations, count_violations
from farehouse.operators.dimensions import get_pickup_dates
from farehouse.operators.fact import (
    build_fact_rows,
    find_overflowed_months,
    summarize_fact,
    with_trip_ids,
)
from farehouse.operators.profile import profile_raw_trips, table_counts
from farehouse.operators.rules import filter_months
from farehouse.operators.star import StarSchema, build_dimensions, get_foreign_keys
from farehouse.period import Month
from farehouse.plans.dimension_upkeep import read_star, insert_missing_dimension_members
from farehouse.plans.ingestion import ingest_raw, read_stored_raw_trips
from farehouse.plans.load_options import (
    DEFAULT_OPTIONS,
    LoadOptions,
    resolve_load_options,
)
from farehouse.runtime import materialize, run_concurrently
from farehouse.schemas import FILE_MONTH_COLUMNS, PICKUP
from farehouse.sources.files import repartition_for_write
from farehouse.sources.tables import Load
from farehouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps each month label to its error message, or None if the month loaded successfully.
MonthOutcomes = dict[str, str | None]

_PICKUP_IN_FILE_MONTH_SQL = f"year({PICKUP}) <=> _anio AND month({PICKUP}) <=> _mes"


def rebuild_clean_model(
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
    raw: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the five dimensions and the fact table from ``raw`` (default: the raw table).

    The existing tables stay in place until all six are staged. If the job crashes after that, the
    next clean layer job publishes them. A month that violates a constraint is excluded entirely,
    and the others still load. Returns the same reports as :func:`validate_clean_model`.
    """
    raw = read_stored_raw_trips(warehouse) if raw is None else raw
    period = options.rules.period
    raw_profile = materialize(profile_raw_trips(raw))
    dimensions = build_dimensions(raw_profile, period, options.cut_off)

    def stage_dimension(name: str) -> Load:
        return warehouse.table(f"clean.{name}").stage(dimensions[name])

    dimension_loads = list(
        run_concurrently(warehouse.spark, stage_dimension, dimensions)
    )
    staged_dimensions = {
        name: load.read()
        for name, load in zip(dimensions, dimension_loads, strict=True)
    }
    fact_load, outcomes = _stage_fact(
        warehouse, raw, staged_dimensions, list(period), options
    )
    warehouse.replace_star(
        dimension_loads, fact_load, options.note | {"months": outcomes}
    )
    return _save_reports(warehouse, raw_profile, period)


def load_fact(
    warehouse: Warehouse,
    raw: DataFrame,
    months: Iterable[Month],
    options: LoadOptions | None = None,
    resume: bool = False,
    months_per_commit: int | None = None,
) -> MonthOutcomes:
    """Overwrite the fact table partitions for the given pickup months, leaving others unchanged.

    Uses the options the table was built with; see :func:`resolve_load_options`. Missing tables are
    created, and new dates and locations are inserted without changing existing keys. Each commit
    checkpoints its months as completed, and ``resume`` skips those. Smaller commits lose less work
    in a crash, but each one reads every raw partition that has rows for its months. Partial output
    from an interrupted load is discarded.
    """
    warehouse.finish_rebuild()
    if stale_tag := warehouse.fact.notes().get("staging"):
        warehouse.fact.discard(stale_tag)
    months = sorted(set(months))
    options = resolve_load_options(
        warehouse, options, replacing=() if resume else months
    )
    options = options.over(options.rules.period.extended_to(months))
    completed: MonthOutcomes = warehouse.fact.notes().get("months", {})
    to_reload = set() if resume else completed.keys() & map(str, months)
    if to_reload:
        completed = {
            label: error for label, error in completed.items() if label not in to_reload
        }
        warehouse.fact.publish(notes=options.note | {"months": completed})
    pending = [month for month in months if str(month) not in completed]
    if not pending:
        return completed

    dimensions = _prepare_dimensions(warehouse, filter_months(raw, pending), options)
    batch_size = months_per_commit or len(pending)
    tag = uuid.uuid4().hex[:12]
    warehouse.fact.publish(notes={"staging": tag})
    while pending:
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        load, outcomes = _stage_fact(warehouse, raw, dimensions, batch, options, tag)
        completed |= outcomes
        progress = {"months": completed, "staging": tag if pending else None}
        warehouse.fact.publish(load, replacing=outcomes, notes=options.note | progress)
    return completed


def validate_clean_model(
    warehouse: Warehouse, raw: DataFrame, months: Iterable[Month]
) -> dict[str, DataFrame]:
    """Insert missing code and location members, then compute and save the clean layer reports.

    The fact table, dates and existing members are unchanged. Orphans are reported without raising.
    """
    raw_profile = materialize(profile_raw_trips(raw))
    insert_missing_dimension_members(warehouse, raw_profile)
    return _save_reports(warehouse, raw_profile, months)


def load_warehouse(
    warehouse: Warehouse, path_template: str, options: LoadOptions = DEFAULT_OPTIONS
) -> dict[str, DataFrame]:
    """Ingest the monthly files into the raw layer, then rebuild the star schema."""
    raw_reports = ingest_raw(warehouse, path_template, options.rules.period)
    return raw_reports | rebuild_clean_model(warehouse, options)


def prepare_fact_for_write(
    raw: DataFrame, dim_fecha: DataFrame, options: LoadOptions
) -> DataFrame:
    """Build fact rows with trip IDs, distributed for a write partitioned by pickup month.

    Raw data is partitioned by file month, so on-time rows need no shuffle unless deduplicating.
    Late-arriving rows are repartitioned because every file has a few for many different months.
    """
    if options.deduplicate:
        deduplicated = build_fact_rows(raw, dim_fecha, options.rules, deduplicate=True)
        return with_trip_ids(repartition_for_write(deduplicated, ["periodo"]))
    on_time_rows = build_fact_rows(
        raw.filter(_PICKUP_IN_FILE_MONTH_SQL), dim_fecha, options.rules
    )
    late_rows = build_fact_rows(
        raw.filter(f"NOT ({_PICKUP_IN_FILE_MONTH_SQL})"), dim_fecha, options.rules
    )
    return with_trip_ids(
        on_time_rows.union(repartition_for_write(late_rows, ["periodo"]))
    )


def _save_reports(
    warehouse: Warehouse, raw_profile: DataFrame, months: Iterable[Month]
) -> dict[str, DataFrame]:
    star = read_star(warehouse)
    summary = materialize(summarize_fact(star["fact_viajes"]))
    outcomes = warehouse.fact.notes().get("months", {})
    return warehouse.save_reports(
        retention=lambda: reports.monthly_retention(
            raw_profile, summary, months, outcomes
        ),
        table_counts=lambda: table_counts(star),
        fact_metrics=lambda: reports.fact_metrics(summary),
        orphans=lambda: reports.orphan_counts(summary, star),
        clean_monthly_distribution=lambda: reports.clean_monthly_distribution(
            summary, star
        ),
        vendor_monthly_fares=lambda: reports.vendor_monthly_fares(summary, star),
    )


def _prepare_dimensions(
    warehouse: Warehouse, raw: DataFrame, options: LoadOptions
) -> StarSchema:
    """Insert the missing members needed to load ``raw`` and return the dimensions."""
    raw_profile = materialize(profile_raw_trips(raw))
    dates = get_pickup_dates(raw_profile, options.rules.period, options.cut_off)
    insert_missing_dimension_members(warehouse, raw_profile, dates)
    dimensions = dict(read_star(warehouse))
    # The dimension retains all historical dates, so restrict it to those derived from the current
    # raw rows. This matters for the cut-off day and keeps a reload consistent with a rebuild.
    return dimensions | {
        "dim_fecha": dimensions["dim_fecha"].join(dates, "fecha", "left_semi")
    }


def _filter_pickup_months(raw: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Filter to the given pickup months, pruning raw partitions that have no matching rows.

    Late-arriving rows can be in any file, so this requires a scan, but only of the pickup column.
    """
    filtered = filter_months(raw, months)
    file_months = filtered.select(*FILE_MONTH_COLUMNS).distinct().collect()
    predicates = (f"_anio = {year} AND _mes = {month}" for year, month in file_months)
    return filtered.filter(" OR ".join(predicates) or "false")


def _stage_fact(
    warehouse: Warehouse,
    raw: DataFrame,
    dimensions: StarSchema,
    months: Sequence[Month],
    options: LoadOptions,
    tag: str = "",
) -> tuple[Load, MonthOutcomes]:
    """Stage all months in a single job, then discard those that violate a constraint."""
    if set(months) != set(options.rules.period):
        raw = _filter_pickup_months(raw, months)
    load = warehouse.fact.stage(
        prepare_fact_for_write(raw, dimensions["dim_fecha"], options), tag
    )
    errors = reports.describe_violations(find_overflowed_months(load.read()))
    if options.enforce_keys:
        staged_rows = load.without(errors).read()
        fk_violations = count_violations(
            staged_rows, ["periodo"], get_foreign_keys(dimensions)
        )
        pk_violations = count_key_violations(
            staged_rows, "viaje_id", "pk_viaje", ["periodo"]
        )
        errors |= reports.describe_violations(fk_violations.union(pk_violations))
    for month, error in sorted(errors.items()):
        logger.warning("%s left out of the fact: %s", month, error)
    load.only(errors).discard()
    return load.without(errors), {
        str(month): errors.get(str(month)) for month in months
    }
