"""Load and query a taxi-trip warehouse."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse import schemas
from farehouse.operators.conform import conform_trips
from farehouse.operators.rules import QualityRules
from farehouse.period import DEFAULT_PERIOD, Month, Period
from farehouse.plans import (
    clean_model,
    compaction,
    dimension_upkeep,
    exports,
    ingestion,
    publishing,
    reconciliation,
    redelivery,
    screening,
)
from farehouse.plans.ingestion import read_stored_raw_trips
from farehouse.plans.load_options import (
    DEFAULT_OPTIONS,
    LoadOptions,
    read_stored_options,
)
from farehouse.ready_made import discover_queries
from farehouse.runtime import get_session
from farehouse.sources.csv_files import read_csv
from farehouse.sources.files import stream_files, write_parquet
from farehouse.sources.jdbc import Database
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import loading, monitors

Reports = dict[str, DataFrame]

# Maps each streaming job to its start function and the arguments that follow the warehouse.
_STREAMS = {
    "ingest": (loading.ingest_arrivals, "sources"),
    "screen": (loading.screen_arrivals, "raw", "rules"),
    "distinct": (loading.store_distinct_trips, "sources"),
    "locations": (loading.track_locations, "raw"),
    "hourly-flow": (monitors.track_hourly_flow, "raw", "rules"),
    "sliding-revenue": (monitors.track_sliding_revenue, "raw", "zones", "rules"),
    "busy-spells": (monitors.track_busy_spells, "raw", "rules"),
    "refund-alerts": (monitors.raise_reversal_alerts, "raw"),
}
_ARGUMENTS = {
    "warehouse": {"help": "folder or URI of the warehouse"},
    "template": {
        "help": "a month's file, such as 'in/trips_{year}-{month:02d}.parquet'"
    },
    "deliveries": {"help": "Parquet dataset of raw rows with delivered_at"},
    "zones": {"help": "Parquet dataset with locationid, borough and zone"},
    "source": {"help": "CSV file or folder"},
    "sources": {"nargs": "+", "help": "CSV files or folders, each with a header"},
    "editions": {
        "help": "Parquet dataset with entry_id, edition_date, locationid, borough, zone"
    },
    "destination": {"help": "folder for the output; earlier output there is replaced"},
    "table": {"help": "a table of the warehouse, as layer.name"},
    "trips": {
        "help": "Parquet folder or external table, partitioned by _anio and _mes"
    },
    "job": {"choices": list(_STREAMS)},
    "arrivals": {
        "help": "folder of Parquet files in one layout, each named for its YYYY-MM"
    },
    "statement": {"help": "Spark SQL"},
    "url": {"help": "JDBC URL of the database"},
    "name": {"help": "a ready-made query; the command 'queries' lists them"},
    "data_dir": {"help": "a warehouse, or a folder with one <table>.parquet per table"},
    "--first": {
        "type": Month.parse,
        "help": f"YYYY-MM; the fact's, or {DEFAULT_PERIOD.first}",
    },
    "--last": {
        "type": Month.parse,
        "help": f"YYYY-MM; the fact's, or {DEFAULT_PERIOD.last}",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the months that the latest load finished",
    },
    "--months-per-commit": {
        "type": int,
        "help": "publish after this many months; default all",
    },
    "--enforce-keys": {
        "action": "store_true",
        "help": "fail a month that has an unlisted code",
    },
    "--deduplicate": {"action": "store_true", "help": "load identical records once"},
    "--include-last-day": {"action": "store_true", "help": "have no cut-off"},
    "--cut-off": {
        "type": datetime.fromisoformat,
        "help": "its day needs a pickup by then to load",
    },
    "--target-mb": {
        "type": int,
        "default": 128,
        "help": "the size of a merged file in MiB",
    },
    "--keep-versions": {
        "type": int,
        "default": 1,
        "help": "versions that may still have readers",
    },
    "--into": {"default": exports.DATABASE_TABLE, "help": "the table to replace"},
    "--options-file": {
        "type": Path,
        "help": "JSON object of JDBC options, such as the password",
    },
    "--columns": {
        "nargs": "+",
        "default": schemas.PASSENGER_NUMERIC_COLUMNS,
        "help": "columns to keep",
    },
    "--layout": {
        "help": "key and column types, as in 'id bigint, age double'; default passengers"
    },
    "--every": {"help": "keep running and look this often, such as '5 minutes'"},
    "--zones": {"help": "Parquet dataset with locationid and borough"},
    "--output": {"help": "save the result here as Parquet instead of showing it"},
}
_PERIOD = ("--first", "--last")
_FACT_OPTIONS = (
    *_PERIOD,
    "--enforce-keys",
    "--deduplicate",
    "--include-last-day",
    "--cut-off",
)


def _resolve_period(args: Namespace, default: Period = DEFAULT_PERIOD) -> Period:
    return Period(args.first or default.first, args.last or default.last)


def _resolve_fact_period(warehouse: Warehouse, args: Namespace) -> Period:
    return _resolve_period(args, read_stored_options(warehouse).rules.period)


def _resolve_load_options(
    args: Namespace, base: LoadOptions | None = None
) -> LoadOptions:
    """Apply CLI flags to the stored load options if given, or to the defaults for the period."""
    base = base or DEFAULT_OPTIONS.over(_resolve_period(args))
    return replace(
        base,
        enforce_keys=args.enforce_keys or base.enforce_keys,
        deduplicate=args.deduplicate or base.deduplicate,
        cut_off=None if args.include_last_day else args.cut_off or base.cut_off,
    )


def _load(warehouse: Warehouse, args: Namespace) -> Reports:
    """Load monthly files into the raw layer, then rebuild the star schema."""
    return clean_model.load_warehouse(
        warehouse, args.template, _resolve_load_options(args)
    )


def _ingest(warehouse: Warehouse, args: Namespace) -> Reports:
    """Load monthly files into the raw layer."""
    return ingestion.ingest_raw(
        warehouse, args.template, _resolve_period(args), args.resume
    )


def _clean(warehouse: Warehouse, args: Namespace) -> Reports:
    """Rebuild the star schema from the raw layer."""
    return clean_model.rebuild_clean_model(warehouse, _resolve_load_options(args))


def _load_fact(warehouse: Warehouse, args: Namespace) -> Reports:
    """Load or reload fact table months using the stored options, preserving dimension keys."""
    raw_df = read_stored_raw_trips(warehouse)
    period = _resolve_fact_period(warehouse, args)
    options = _resolve_load_options(args, read_stored_options(warehouse))
    clean_model.load_fact(
        warehouse, raw_df, period, options, args.resume, args.months_per_commit
    )
    return clean_model.validate_clean_model(warehouse, raw_df, period)


def _validate(warehouse: Warehouse, args: Namespace) -> Reports:
    """Add missing code and location dimension members, then validate the star schema."""
    raw_df = read_stored_raw_trips(warehouse)
    period = _resolve_fact_period(warehouse, args)
    return clean_model.validate_clean_model(warehouse, raw_df, period)


def _reconcile(warehouse: Warehouse, args: Namespace) -> Reports:
    """Reconcile the fact table against the raw layer, reporting missing and extra trips."""
    return reconciliation.reconcile_fact(
        warehouse, _resolve_fact_period(warehouse, args)
    )


def _repair(warehouse: Warehouse, args: Namespace) -> Reports:
    """Finish an interrupted rebuild and add missing clean tables and dimension members."""
    raw_df = read_stored_raw_trips(warehouse)
    period = _resolve_fact_period(warehouse, args)
    cut_off = read_stored_options(warehouse).cut_off
    return {
        "table_counts": dimension_upkeep.repair_clean_model(
            warehouse, raw_df, period, cut_off
        )
    }


def _redeliver(warehouse: Warehouse, args: Namespace) -> None:
    """Apply redelivered files and reload the affected fact months using the stored options."""
    deliveries_df = warehouse.spark.read.parquet(args.deliveries)
    print("replaced:", *redelivery.replace_raw_months(warehouse, deliveries_df))
    print("reloaded:", *redelivery.refresh_fact(warehouse))


def _add_editions(warehouse: Warehouse, args: Namespace) -> Reports:
    """Merge dated editions of the zone lookup into the location name history."""
    editions_df = warehouse.spark.read.parquet(args.editions)
    versions_df = dimension_upkeep.add_zone_editions(warehouse, editions_df)
    return {
        "new versions": versions_df.groupBy("valid_from").count().orderBy("valid_from")
    }


def _merge_location_names(warehouse: Warehouse, args: Namespace) -> Reports:
    """Upsert the published zone names into the location dimension."""
    zones_df = warehouse.spark.read.parquet(args.zones)
    merged_df = dimension_upkeep.upsert_locations(
        warehouse, read_stored_raw_trips(warehouse), zones_df
    )
    return {"locations": merged_df.groupBy("outcome").count()}


def _screen(warehouse: Warehouse, args: Namespace) -> Reports:
    """Apply the data quality rules to split raw trips into accepted and rejected rows."""
    rules = QualityRules(_resolve_period(args))
    rejected_df = screening.screen_trips(
        warehouse, read_stored_raw_trips(warehouse), rules
    )
    return {"rejected": rejected_df.groupBy("reasons").count()}


def _adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Register an existing trip dataset as the raw table without copying it."""
    warehouse.adopt_raw_trips(args.trips)


def _compact(warehouse: Warehouse, args: Namespace) -> Reports:
    """Compact the small files left in a table by appends or streaming writes."""
    return {
        "files": compaction.compact(warehouse, args.table, args.target_mb * 1024 * 1024)
    }


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish plain Parquet copies of the raw table and star schema, refreshed after each load."""
    for table in publishing.publish_tables(warehouse):
        print(table.name, publishing.published_folder(table))


def _expire(warehouse: Warehouse, args: Namespace) -> None:
    """Remove superseded and abandoned loads from the table folders."""
    warehouse.expire(args.keep_versions)


def _sql(warehouse: Warehouse, args: Namespace) -> Reports:
    """Run a Spark SQL query against the warehouse tables."""
    return _report_result(warehouse.sql(args.statement), args)


def _list_unused_folders(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders no longer referenced by any table."""
    for folder in warehouse.unused_folders():
        print(folder)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job that updates a table from trip files arriving in a folder."""
    schema = warehouse.spark.read.parquet(args.arrivals).schema
    source_df = loading.with_month_from_file_name(
        stream_files(warehouse.spark, args.arrivals, schema)
    )
    raw_df = conform_trips(source_df, schemas.RAW)
    rules = QualityRules(_resolve_period(args))
    start, *input_names = _STREAMS[args.job]
    inputs = {"raw": raw_df, "sources": [raw_df], "rules": rules}
    if "zones" in input_names:
        if not args.zones:
            raise SystemExit(f"{args.job} needs --zones")
        inputs["zones"] = warehouse.spark.read.parquet(args.zones)
    start(
        warehouse, *(inputs[name] for name in input_names), every=args.every
    ).awaitTermination()


def _export_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Export the valid trips with their location names."""
    zones_df = warehouse.spark.read.parquet(args.zones)
    rules = QualityRules(_resolve_period(args))
    exports.export_trips_csv(
        read_stored_raw_trips(warehouse), zones_df, args.destination, rules
    )


def _combine(spark: SparkSession, args: Namespace) -> Reports:
    """Union monthly files into one Parquet dataset."""
    return {
        "files": exports.combine_months(
            spark, args.template, args.destination, _resolve_period(args)
        )
    }


def _load_database(spark: SparkSession, args: Namespace) -> Reports:
    """Load monthly files into a database table over JDBC."""
    options = json.loads(args.options_file.read_text()) if args.options_file else {}
    database = Database(args.url, options)
    period = _resolve_period(args)
    return {
        "files": exports.load_database(
            spark, args.template, database, period, args.into
        )
    }


def _impute_csv(spark: SparkSession, args: Namespace) -> None:
    """Select numeric columns from a CSV and impute missing values with the median."""
    exports.impute_csv(
        spark, args.source, args.destination, args.columns, _resolve_schema(args)
    )


def _combine_csv(spark: SparkSession, args: Namespace) -> None:
    """Union the selected columns of several CSV sources, matching them by header name."""
    exports.combine_csv(
        spark, args.sources, args.destination, args.columns, _resolve_schema(args)
    )


def _convert_csv(spark: SparkSession, args: Namespace) -> None:
    """Convert well-formed CSV files to a Parquet dataset with an inferred schema."""
    df = read_csv(spark, args.source)
    write_parquet(df, args.destination)
    print(df.schema.toDDL())


def _resolve_schema(args: Namespace) -> StructType:
    return StructType.fromDDL(args.layout) if args.layout else schemas.PASSENGER


def _query(spark: SparkSession, args: Namespace) -> Reports:
    """Run a ready-made query on a folder of tables."""
    query = discover_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"there is no query {args.name}; the command 'queries' lists them"
        )
    return _report_result(query(spark, args.data_dir), args)


def _report_result(df: DataFrame, args: Namespace) -> Reports:
    if args.output:
        write_parquet(df, args.output)
        return {}
    return {"result": df}


# Handlers receive a Warehouse if the command has a "warehouse" argument, else the SparkSession.
_COMMANDS = {
    "load": (_load, "warehouse", "template", *_FACT_OPTIONS),
    "ingest": (_ingest, "warehouse", "template", *_PERIOD, "--resume"),
    "clean": (_clean, "warehouse", *_FACT_OPTIONS),
    "load-fact": (
        _load_fact,
        "warehouse",
        *_FACT_OPTIONS,
        "--resume",
        "--months-per-commit",
    ),
    "validate": (_validate, "warehouse", *_PERIOD),
    "repair": (_repair, "warehouse", *_PERIOD),
    "redeliver": (_redeliver, "warehouse", "deliveries"),
    "reconcile": (_reconcile, "warehouse", *_PERIOD),
    "add-editions": (_add_editions, "warehouse", "editions"),
    "name-locations": (_merge_location_names, "warehouse", "zones"),
    "screen": (_screen, "warehouse", *_PERIOD),
    "adopt": (_adopt, "warehouse", "trips"),
    "compact": (_compact, "warehouse", "table", "--target-mb"),
    "publish": (_publish, "warehouse"),
    "expire": (_expire, "warehouse", "--keep-versions"),
    "sql": (_sql, "warehouse", "statement", "--output"),
    "unused": (_list_unused_folders, "warehouse"),
    "stream": (_stream, "warehouse", "job", "arrivals", *_PERIOD, "--every", "--zones"),
    "export-csv": (_export_csv, "warehouse", "zones", "destination", *_PERIOD),
    "combine": (_combine, "template", "destination", *_PERIOD),
    "load-database": (
        _load_database,
        "template",
        "url",
        *_PERIOD,
        "--into",
        "--options-file",
    ),
    "impute-csv": (_impute_csv, "source", "destination", "--columns", "--layout"),
    "combine-csv": (_combine_csv, "sources", "destination", "--columns", "--layout"),
    "convert-csv": (_convert_csv, "source", "destination"),
    "query": (_query, "name", "data_dir", "--output"),
}
# Warehouse commands that cannot leave the published copies stale.
_SKIP_REPUBLISH_COMMANDS = (
    "publish",
    "reconcile",
    "screen",
    "sql",
    "unused",
    "export-csv",
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farehouse", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to show of each report"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show its reports."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    spark = spark or get_session()
    context = Warehouse(spark, args.warehouse) if "warehouse" in args else spark
    reports = args.run(context, args) or {}
    may_need_republish = (
        "warehouse" in args and args.command not in _SKIP_REPUBLISH_COMMANDS
    )
    if may_need_republish and publishing.is_published(context):
        publishing.publish_tables(context)
    for title, report_df in reports.items():
        print(title)
        report_df.show(args.rows, truncate=False)
