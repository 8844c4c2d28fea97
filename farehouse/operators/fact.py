"""Transform raw trips into fact table rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    expr,
    isnull,
    when,
)

from farehouse.functions.labels import month_label
from farehouse.functions.numbers import (
    any_amount_overflows,
    code,
    measure,
    nearest_int,
    missing_to_zero,
)
from farehouse.functions.times import DAY, rounded_minutes, time_slot
from farehouse.operators.duplicates import distinct_trips
from farehouse.operators.profile import pickup_range_aggregates
from farehouse.operators.rules import DEFAULT_RULES, QualityRules, filter_valid_trips
from farehouse.period import Period
from farehouse.schemas import CHARGE_COLUMNS, DROPOFF, FACT, MEASURE_COLUMNS, PICKUP

# A 63-bit trip ID supports 16 million write tasks, 536 million rows per task and 85 years of months.
_TASK_BITS, _ROW_BITS, _MONTH_BITS = 24, 29, 10
# monotonically_increasing_id() stores the task's partition ID above this many low bits.
_SPARK_ROW_BITS = 33


def conform_keys(trips_df: DataFrame) -> DataFrame:
    """Add dimension keys and round passenger counts to integers. Unknown codes pass through."""
    return trips_df.withColumns(
        {
            "vendor_id": code("vendorid"),
            "pickup_location_id": expr("bigint(pulocationid)"),
            "dropoff_location_id": expr("bigint(dolocationid)"),
            "payment_id": code("payment_type"),
            "ratecode_id": code("ratecodeid"),
            "passenger_count": nearest_int("passenger_count"),
        }
    )


def conform_measures(trips_df: DataFrame) -> DataFrame:
    """Round distance, amounts and ``duracion_minutos`` to two decimal places.

    Missing charges default to 0.
    """
    filled_df = trips_df.withColumns(
        {name: missing_to_zero(name) for name in CHARGE_COLUMNS}
    )
    return filled_df.withColumns(
        {name: measure(name) for name in MEASURE_COLUMNS}
        | {"duracion_minutos": rounded_minutes(PICKUP, DROPOFF)}
    )


def lookup_date_key(
    trips_df: DataFrame, dim_fecha: DataFrame, period: Period
) -> DataFrame:
    """Add ``fecha_id`` and the month ``periodo``, dropping trips with no matching date."""
    # Safe to broadcast: at most one row per day of the period.
    dates_df = dim_fecha.filter(
        f"fecha >= DATE '{period.start}' AND fecha < DATE '{period.end}'"
    )
    keys_df = dates_df.select(
        expr("unix_date(fecha) AS _day"),
        "fecha_id",
        month_label("fecha").alias("periodo"),
    )
    return trips_df.join(
        broadcast(keys_df), time_slot(PICKUP, DAY) == col("_day")
    ).drop("_day")


def build_range_checks() -> dict[str, Column]:
    """Build predicates that are true when a raw value would overflow its fact column."""
    outside_int_range = "NOT BETWEEN -2147483648 AND 2147483647"
    rate_overflows = "ratecodeid < -2147483648.5d OR ratecodeid BETWEEN 2147483647.5d AND double('inf')"
    return {
        "amount_range": any_amount_overflows(*MEASURE_COLUMNS),
        "code_range": expr(
            f"vendorid {outside_int_range} OR payment_type {outside_int_range} OR {rate_overflows}"
        ),
    }


def find_out_of_range_months(
    raw_df: DataFrame, dim_fecha: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count range check ``violations`` by ``periodo`` and ``constraint_name``.

    The checks are pushed down to the Parquet scan, which skips row groups that cannot match.
    """
    checks = build_range_checks()
    out_of_range_df = filter_valid_trips(
        raw_df.filter(reduce(or_, checks.values())), rules
    )
    return _count_range_violations(
        lookup_date_key(out_of_range_df, dim_fecha, rules.period), checks
    )


def find_overflowed_months(fact_df: DataFrame) -> DataFrame:
    """Compute :func:`find_out_of_range_months` from staged fact rows, where overflows are null.

    Parquet null counts let the scan skip row groups with no overflows, and raw data is not reread.
    """
    code_columns = ("vendor_id", "payment_id", "ratecode_id")
    checks = {
        "amount_range": reduce(or_, map(isnull, MEASURE_COLUMNS)),
        "code_range": reduce(or_, map(isnull, code_columns)),
    }
    return _count_range_violations(fact_df.filter(reduce(or_, checks.values())), checks)


def _count_range_violations(
    trips_df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    failed_checks = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    return (
        trips_df.select("periodo", explode(failed_checks).alias("constraint_name"))
        .groupBy("periodo", "constraint_name")
        .agg(expr("count(*) AS violations"))
    )


def build_fact_rows(
    raw_df: DataFrame,
    dim_fecha: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    deduplicate: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform valid trips on the given dates to the fact schema, with ``periodo`` but no trip ID.

    ``keep`` lists additional raw columns to pass through.
    """
    trips_df = filter_valid_trips(raw_df, rules)
    if deduplicate:
        trips_df = distinct_trips(trips_df)
    conformed_df = conform_measures(
        conform_keys(lookup_date_key(trips_df, dim_fecha, rules.period))
    )
    renamed_df = conformed_df.withColumnsRenamed(
        {PICKUP: "pickup_datetime", DROPOFF: "dropoff_datetime"}
    )
    return renamed_df.selectExpr(
        "int(fecha_id) AS fecha_id", *FACT.names[2:], "periodo", *keep
    )


def with_trip_ids(fact_df: DataFrame) -> DataFrame:
    """Prepend a unique ``viaje_id`` column to fact rows without a shuffle.

    The high bits are unique within a write and the low bits encode the pickup month. Months are
    always written in full, so IDs stay unique across runs and reloading one month leaves the IDs
    of other months unchanged.
    """
    numbered_df = fact_df.selectExpr("monotonically_increasing_id() AS viaje_id", "*")
    return numbered_df.withColumn(
        "viaje_id", encode_trip_id("viaje_id", "pickup_datetime")
    )


def encode_trip_id(id_col: str, pickup_col: str) -> Column:
    """Pack a Spark row ID's task and row numbers with the pickup month. Raise on overflow."""
    task = f"shiftright({id_col}, {_SPARK_ROW_BITS})"
    row = f"{id_col} % {2**_SPARK_ROW_BITS}"
    month = f"pmod(12 * year({pickup_col}) + month({pickup_col}), {2**_MONTH_BITS})"
    packed = (
        f"shiftleft(shiftleft({task}, {_ROW_BITS}) + {row}, {_MONTH_BITS}) + {month}"
    )
    in_range = f"{task} < {2**_TASK_BITS} AND {row} < {2**_ROW_BITS}"
    return expr(
        f"if({in_range}, {packed}, raise_error('too many tasks or rows for a trip id'))"
    )


def fact_viajes(
    raw_df: DataFrame, dim_fecha: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Build the fact table as a load would store it, excluding any month with a range violation."""
    # Safe to broadcast: at most two rows per month of the period.
    failed_months_df = broadcast(
        find_out_of_range_months(raw_df, dim_fecha, rules).select("periodo")
    )
    valid_dates_df = dim_fecha.join(
        failed_months_df, month_label("fecha") == col("periodo"), "left_anti"
    )
    return with_trip_ids(build_fact_rows(raw_df, valid_dates_df, rules))


def summarize_fact(fact_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate trip count, pickup range and measure totals by day, vendor and payment type.

    All fact reports can be derived from this summary, so they share a single pass over the trips.
    """
    sum_columns = ("total_amount", "duracion_minutos", "trip_distance")
    return fact_df.groupBy("periodo", "fecha_id", "vendor_id", "payment_id").agg(
        expr("count(*) AS viajes"),
        *pickup_range_aggregates("pickup_datetime"),
        *(expr(f"sum({name}) AS {name}") for name in sum_columns),
        *extra_aggs,
    )


def summarize_unloaded_fact(
    raw_df: DataFrame, dim_fecha: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize :func:`fact_viajes` in one pass by dropping failed months after aggregation."""
    flagged_df = raw_df.withColumn(
        "overflows", reduce(or_, build_range_checks().values())
    )
    fact_df = build_fact_rows(flagged_df, dim_fecha, rules, keep=["overflows"])
    summary_df = summarize_fact(fact_df, expr("count_if(overflows) AS overflows"))
    checked_df = summary_df.withColumn(
        "overflows", expr("sum(overflows) OVER (PARTITION BY periodo)")
    )
    return checked_df.filter("overflows = 0").drop("overflows")
