"""Validation reports generated at the end of a star schema load.

The ``summary`` argument is the output of :func:`farehouse.operators.fact.summarize_fact`.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from farehouse.functions.labels import month_label, orphan_status
from farehouse.functions.numbers import rounded_mean
from farehouse.functions.times import month_start
from farehouse.operators.constraints import (
    ForeignKey,
    count_violations,
    require_unique_keys,
)
from farehouse.operators.fact import conform_keys, build_range_checks
from farehouse.operators.ordering import order_and_limit
from farehouse.operators.rules import (
    DEFAULT_RULES,
    QualityRules,
    filter_months,
    filter_valid_trips,
)
from farehouse.operators.star import StarSchema, get_foreign_keys, star_join
from farehouse.period import Month
from farehouse.runtime import create_local_dataframe
from farehouse.schemas import PICKUP, TEXT, schema

# Foreign keys checked for orphans on every load, keyed by their check name in the report.
_ORPHAN_CHECKS = {
    "Viajes sin fecha": "fk_fecha",
    "Viajes sin vendor": "fk_vendor",
    "Viajes sin payment": "fk_payment",
}


def describe_violations(violations: DataFrame) -> dict[str, str]:
    """Build an error message per failing month from violation counts by month and constraint."""
    messages_by_month = defaultdict(list)
    for month, constraint, trip_count in sorted(
        violations.filter("violations > 0").collect()
    ):
        messages_by_month[month].append(
            f"{constraint} broken by {trip_count} of its trips"
        )
    return {month: "; ".join(messages) for month, messages in messages_by_month.items()}


def monthly_retention(
    raw_profile: DataFrame,
    summary: DataFrame,
    months: Iterable[Month],
    errors: Mapping[str, str | None],
) -> DataFrame:
    """Compare raw and fact table row counts for each pickup month.

    ``estado`` is ``OK``, ``SIN DATOS`` if the month has no raw rows, or ``ERROR`` if its label
    has a message in ``errors``. The last two statuses are reported with zero counts.
    """
    months = list(months)
    labels = [str(month) for month in months]
    outcomes = create_local_dataframe(
        raw_profile.sparkSession,
        [(label, errors.get(label)) for label in labels],
        schema(periodo=TEXT, detalle=TEXT),
    )
    raw_counts = filter_months(raw_profile, months)
    fact_counts = summary.filter(col("periodo").isin(labels))
    combined_counts = (
        outcomes.selectExpr("periodo", "detalle", "0L AS offered", "0L AS stored")
        .union(raw_counts.select(month_label(PICKUP), lit(None), "filas", lit(0)))
        .union(fact_counts.selectExpr("periodo", "NULL", "0", "viajes"))
    )
    totals = combined_counts.groupBy("periodo").agg(
        expr("if(count(detalle) = 0, sum(offered), 0) AS filas_raw"),
        expr("if(count(detalle) = 0, sum(stored), 0) AS filas_clean"),
        expr("max(detalle) AS detalle"),
    )
    pct_tenths_sql = "(2000 * filas_clean + filas_raw) div (2 * filas_raw)"
    return totals.selectExpr(
        "periodo",
        "filas_raw",
        "filas_clean",
        f"if(filas_raw = 0, 0, {pct_tenths_sql}) / 10 AS pct_retenido",
        "CASE WHEN detalle IS NOT NULL THEN 'ERROR' WHEN filas_raw = 0 THEN 'SIN DATOS'"
        " ELSE 'OK' END AS estado",
        "detalle",
    )


def fact_metrics(summary: DataFrame) -> DataFrame:
    """Return one row: date range, trip count, mean total/duration/distance, whole-dollar revenue."""
    return summary.agg(
        expr("min(fecha_min) AS fecha_min"),
        expr("max(fecha_max) AS fecha_max"),
        expr("coalesce(sum(viajes), 0) AS total_viajes"),
        rounded_mean("total_amount", "viajes", 2).alias("tarifa_promedio"),
        rounded_mean("duracion_minutos", "viajes", 1).alias("duracion_prom_min"),
        rounded_mean("trip_distance", "viajes", 2).alias("distancia_prom"),
        expr("cast(sum(total_amount) AS decimal(20,0)) AS ingreso_total"),
    )


def orphan_counts(summary: DataFrame, dimensions: StarSchema) -> DataFrame:
    """Count fact rows whose date, vendor or payment key is null or missing from its dimension."""
    foreign_keys = get_foreign_keys(dimensions)
    checks = {
        check_name: foreign_keys[fk_name]
        for check_name, fk_name in _ORPHAN_CHECKS.items()
    }
    counts = count_violations(summary, [], checks, weight="viajes").toDF(
        "check_name", "orphans"
    )
    return counts.withColumn("estado", orphan_status("orphans"))


def clean_monthly_distribution(summary: DataFrame, dimensions: StarSchema) -> DataFrame:
    """Count fact rows by the date dimension's year and month."""
    grouped = star_join(summary, dimensions["dim_fecha"]).groupBy("anio", "mes")
    return grouped.agg(expr("sum(viajes) AS viajes_clean"))


def vendor_monthly_fares(
    summary: DataFrame, dimensions: StarSchema, limit: int | None = 12
) -> DataFrame:
    """Return trip count and mean total by month and vendor, sorted by key and optionally limited."""
    group_keys = ["anio", "mes", "vendor_nombre"]
    grouped = star_join(
        summary, dimensions["dim_fecha"], dimensions["dim_vendor"]
    ).groupBy(group_keys)
    report = grouped.agg(
        expr("sum(viajes) AS viajes"),
        rounded_mean("total_amount", "viajes", 2).alias("tarifa_prom"),
    )
    return order_and_limit(report, group_keys, limit)


def check_constraints(
    raw: DataFrame, dimensions: StarSchema, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per pickup month, the valid trips that would violate each constraint if loaded.

    Raises if the dimension keys fail validation, since the counts would then be unreliable.
    """
    date_dim = dimensions["dim_fecha"]
    require_unique_keys(
        {
            "fecha_id": date_dim,
            "fecha": date_dim,
            "location_id": dimensions["dim_location"],
        }
    )
    # Raw rows have no fecha_id yet, so they are matched by date.
    date_fk = ForeignKey(f"unix_date(date({PICKUP}))", date_dim, "unix_date(fecha)")
    foreign_keys = get_foreign_keys(dimensions) | {"fk_fecha": date_fk}
    trips = conform_keys(filter_valid_trips(raw, rules)).withColumn(
        "periodo", month_start(PICKUP)
    )
    checks = {"amount_range": build_range_checks()["amount_range"]}
    counts = count_violations(trips, ["periodo"], foreign_keys, checks)
    return counts.withColumn("periodo", month_label("periodo"))
