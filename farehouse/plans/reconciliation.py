"""Row-level reconciliation of the stored fact table against the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from farehouse.functions.labels import month_label
from farehouse.functions.times import MINUTE, time_slot
from farehouse.operators.constraints import ForeignKey, count_violations
from farehouse.operators.dimensions import build_code_dimensions, dim_fecha
from farehouse.operators.fact import build_fact_rows, find_out_of_range_months
from farehouse.operators.reports import describe_violations
from farehouse.period import Period
from farehouse.plans.ingestion import read_stored_raw_trips
from farehouse.plans.load_options import LoadOptions, read_stored_options
from farehouse.runtime import create_local_dataframe, materialize
from farehouse.schemas import FACT, TEXT, schema
from farehouse.shuffles import repartition_by_keys, estimate_num_partitions
from farehouse.sources.warehouse import Warehouse

DIFFERENCES_TABLE = "audit.fact_differences"

# Surrogate keys are excluded because a rebuild assigns different ones.
_COMPARED_COLUMNS = [
    "periodo",
    *(name for name in FACT.names if name not in ("viaje_id", "fecha_id")),
]
# Skew threshold: a minute with more pickups than this may contain a heavily duplicated record.
_CROWD = 100_000


def reconcile_fact(warehouse: Warehouse, period: Period) -> dict[str, DataFrame]:
    """Match the stored fact rows one to one with the rows that a rebuild would produce now.

    Neither table is modified, and differences do not raise. The rebuild uses the options the fact
    table was built with. Returns two stored results: ``differences`` lists each unmatched trip,
    with how many of its copies are ``missing`` from the fact table or ``surplus`` in it, and
    ``reconciliation`` has each month's ``matched``, ``missing`` and ``surplus`` row counts.
    """
    month_labels = [str(month) for month in period]
    stored_df = warehouse.fact.read(month_labels)
    rebuilt_df = _build_expected_fact(
        read_stored_raw_trips(warehouse), read_stored_options(warehouse).over(period)
    )
    expected_df = rebuilt_df.select(*_COMPARED_COLUMNS, lit(1).alias("owed"))
    unmatched_df = _find_unreconciled_trips(
        expected_df.union(stored_df.select(*_COMPARED_COLUMNS, lit(-1)))
    ).selectExpr(
        *_COMPARED_COLUMNS,
        "greatest(owed, 0) AS missing",
        "greatest(-owed, 0) AS surplus",
    )
    table = warehouse.table(DIFFERENCES_TABLE)
    table.overwrite(unmatched_df)
    differences = table.read()

    months = create_local_dataframe(
        warehouse.spark, zip(month_labels), schema(periodo=TEXT)
    )
    totals = (
        months.selectExpr("periodo", "0L AS held", "0L AS missing", "0L AS surplus")
        .union(stored_df.selectExpr("periodo", "1", "0", "0"))
        .union(differences.selectExpr("periodo", "0", "missing", "surplus"))
        .groupBy("periodo")
        .agg(
            expr("sum(held - surplus) AS matched"),
            expr("sum(missing) AS missing"),
            expr("sum(surplus) AS surplus"),
        )
    )
    return warehouse.save_reports(reconciliation=lambda: totals) | {
        "differences": differences
    }


def _find_unreconciled_trips(signed_trips: DataFrame) -> DataFrame:
    """Return the trips whose signed counts do not sum to zero, with the net count in ``owed``.

    Nearly all trips are distinct, so they are shuffled before aggregation. Trips in a skewed minute
    are pre-aggregated per input partition, so a heavily duplicated record does not become a hot key.
    """
    num_partitions = estimate_num_partitions(signed_trips)

    def sum_signed_counts(df: DataFrame, keys: list[str]) -> DataFrame:
        net_counts = (
            repartition_by_keys(df, keys, num_partitions)
            .groupBy(keys)
            .agg(expr("sum(owed) AS owed"))
        )
        return net_counts.filter("owed != 0")

    with_minute = signed_trips.withColumn(
        "minute", time_slot("pickup_datetime", MINUTE)
    )
    # Safe to broadcast: at most one row per minute of the period.
    skewed_minutes = with_minute.groupBy("minute").count().filter(col("count") > _CROWD)
    salted_df = with_minute.join(
        broadcast(skewed_minutes), "minute", "left"
    ).selectExpr(
        *signed_trips.columns, "if(count IS NULL, 0, spark_partition_id()) AS reader"
    )
    return sum_signed_counts(
        sum_signed_counts(salted_df, [*_COMPARED_COLUMNS, "reader"]), _COMPARED_COLUMNS
    )


def _build_expected_fact(raw: DataFrame, options: LoadOptions) -> DataFrame:
    """Build the rows that a load would store, excluding months that would fail validation."""
    dates = materialize(dim_fecha(raw, options.rules.period, options.cut_off))
    violations = find_out_of_range_months(raw, dates, options.rules)
    if options.enforce_keys:
        foreign_keys = {
            name: ForeignKey(dim_df.columns[0], dim_df, dim_df.columns[0])
            for name, dim_df in build_code_dimensions(raw.sparkSession).items()
        }
        trips = build_fact_rows(raw, dates, options.rules)
        violations = violations.union(
            count_violations(trips, ["periodo"], foreign_keys)
        )
    valid_dates = dates.filter(
        ~month_label("fecha").isin(list(describe_violations(violations)))
    )
    return build_fact_rows(raw, valid_dates, options.rules, options.deduplicate)
