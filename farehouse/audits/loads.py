"""File and load audits for completeness, late-arriving data, schema drift and rejected rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag

from farehouse.functions.times import HOUR, epoch_micros, to_micros
from farehouse.operators.conform import align_to_schema
from farehouse.operators.duplicates import get_latest_deliveries, filter_by_deliveries
from farehouse.operators.profile import group_by_file_month
from farehouse.operators.rules import DEFAULT_RULES, QualityRules, filter_months
from farehouse.operators.spans import build_bucketed_spans
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.runtime import broadcast_if_small
from farehouse.schemas import DROPOFF, FILE_MONTH_COLUMNS, PICKUP, RAW

# Natural key that identifies the same trip across versions of a row.
_TRIP_KEY_COLUMNS = ("vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid")


def rule_failure_counts(
    raw: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule, per file month."""
    predicates = rules.tests()
    rule_masks = {name: 1 << index for index, name in enumerate(predicates)}
    failure_mask_sql = " + ".join(
        f"if({predicates[name]}, 0, {mask})" for name, mask in rule_masks.items()
    )
    rule_counts_sql = ", ".join(
        f"struct('{name}' AS rule_name, count_if(failures & {mask} != 0) AS failed,"
        f" count_if(failures = {mask}) AS failed_alone)"
        for name, mask in rule_masks.items()
    )
    return (
        group_by_file_month(raw.withColumn("failures", expr(failure_mask_sql)))
        .agg(expr("count(*) AS row_count"), expr(f"array({rule_counts_sql}) AS rules"))
        .selectExpr("*", "inline(rules)")
        .select("anio", "mes", "rule_name", "row_count", "failed", "failed_alone")
    )


def file_lateness(raw: DataFrame) -> DataFrame:
    """Count each file's rows by the lag from pickup month to file month (negative if early)."""
    months_late_sql = (
        f"12 * (bigint(_anio) - year({PICKUP})) + _mes - month({PICKUP}) AS months_late"
    )
    grouped = raw.groupBy(
        expr("_anio AS anio"), expr("_mes AS mes"), expr(months_late_sql)
    )
    return grouped.agg(expr("count(*) AS trips")).selectExpr(
        "*", "trips / sum(trips) OVER (PARTITION BY anio, mes) AS share"
    )


def load_log_reconciliation(load_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile each month's latest log entry with the stored row count and add a ``verdict``."""
    log_summary = load_log.groupBy("anio", "mes").agg(
        expr("max_by(struct(filas, estado), struct(ejecutado_en, id)) AS latest"),
        expr("count(*) AS attempts"),
        expr("count_if(estado != 'OK') AS failures"),
    )
    stored_counts = group_by_file_month(raw).agg(expr("count(*) AS stored_rows"))
    return (
        log_summary.join(stored_counts, ["anio", "mes"], "full")
        .fillna(0, ["stored_rows", "attempts", "failures"])
        .selectExpr(
            "anio",
            "mes",
            "latest.filas AS logged_rows",
            "stored_rows",
            "attempts",
            "failures",
            "CASE WHEN attempts = 0 THEN 'unlogged' WHEN latest.estado != 'OK' THEN 'failed'"
            " WHEN latest.filas != stored_rows THEN 'mismatch' ELSE 'match' END AS verdict",
        )
    )


def schema_drift_report(file_columns: DataFrame) -> DataFrame:
    """Report how each column changes when its file is aligned to the earliest file's schema.

    ``file_columns`` has one row per file and column. The ``outcome`` is ``kept``, ``retyped``,
    ``dropped`` or ``filled`` with nulls.
    """
    file_keys = ["file_year", "file_month"]
    trimmed_name = r"regexp_replace(column_name, r'(?U)\A\s+|\s+\z', '')"
    # The Unicode collation makes lower-casing independent of the machine's locale.
    lowercase_name = (
        f"collate(lower(collate({trimmed_name}, 'UNICODE')), 'UTF8_BINARY')"
    )
    source_columns = file_columns.groupBy(
        *file_keys, expr(f"replace({lowercase_name}, ' ', '_') AS normalized_name")
    ).agg(
        expr("min_by(column_name, ordinal) AS source_name"),
        expr("min_by(column_type, ordinal) AS source_type"),
    )
    # Collect the earliest file's schema into a single array with one entry per column.
    target_schema = (
        source_columns.groupBy(file_keys)
        .agg(
            expr(
                "collect_list(struct(normalized_name, source_type AS target_type)) AS layout"
            )
        )
        .selectExpr("min_by(layout, struct(file_year, file_month))")
    )
    files = (
        file_columns.select(file_keys)
        .distinct()
        .withColumn("layout", target_schema.scalar())
    )
    expected_columns = files.selectExpr(*file_keys, "inline(layout)")
    return source_columns.join(
        expected_columns, [*file_keys, "normalized_name"], "full"
    ).selectExpr(
        "*",
        "CASE WHEN target_type IS NULL THEN 'dropped' WHEN source_type IS NULL THEN 'filled'"
        " WHEN source_type != target_type THEN 'retyped' ELSE 'kept' END AS outcome",
    )


def resent_file_diff(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare the latest delivery of each re-sent month with the rows already loaded.

    Identical rows are matched first, then the remaining rows are matched by trip key. Match counts
    are derived from group sizes without joining individual rows.
    """
    latest_deliveries = broadcast_if_small(get_latest_deliveries(deliveries))
    loaded_rows = align_to_schema(
        raw.join(latest_deliveries, list(FILE_MONTH_COLUMNS), "left_semi"), RAW
    )
    resent_rows = align_to_schema(
        filter_by_deliveries(deliveries, latest_deliveries), RAW
    )
    version_counts = (
        loaded_rows.selectExpr("*", "1 AS old", "0 AS new")
        .union(resent_rows.selectExpr("*", "0", "1"))
        .groupBy(RAW.names)
        .agg(expr("sum(old) AS old"), expr("sum(new) AS new"))
    )
    trip_counts = version_counts.groupBy(*FILE_MONTH_COLUMNS, *_TRIP_KEY_COLUMNS).agg(
        expr("sum(least(old, new)) AS equal"),
        expr("sum(old) AS old"),
        expr("sum(new) AS new"),
    )
    return group_by_file_month(trip_counts).agg(
        expr("sum(equal) AS unchanged"),
        expr("sum(least(old, new) - equal) AS changed"),
        expr("sum(old - least(old, new)) AS removed"),
        expr("sum(new - least(old, new)) AS added"),
    )


def vendor_feed_gaps(
    raw: DataFrame,
    period: Period = DEFAULT_PERIOD,
    gap_threshold: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between each vendor's consecutive pickups."""
    pickups = filter_months(raw, period).selectExpr(
        "coalesce(vendorid, 0) AS vendor_id", PICKUP
    )
    gaps = build_bucketed_spans(pickups, ["vendor_id"], PICKUP, gap_threshold).select(
        "vendor_id",
        lag("last")
        .over(Window.partitionBy("vendor_id").orderBy("first"))
        .alias("gap_start"),
        col("first").alias("gap_end"),
    )
    gap_micros = epoch_micros("gap_end") - epoch_micros("gap_start")
    return gaps.filter(gap_micros > to_micros(gap_threshold)).withColumns(
        {
            "gap_hours": gap_micros / HOUR,
            "missing_days": expr(
                "greatest(datediff(date(gap_end), date(gap_start)) - 1, 0)"
            ),
        }
    )
