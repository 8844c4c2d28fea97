"""Streams that incrementally maintain aggregates, sessions and alerts from raw trip rows."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from farehouse.analytics.revenue import UNKNOWN_BOROUGH
from farehouse.audits.records import BILLED_TRIP_KEY, billing_entries
from farehouse.functions.numbers import cents, cents_to_dollars
from farehouse.functions.times import (
    HOUR,
    MINUTE,
    epoch_micros,
    to_micros,
    slot_start,
    time_slot,
)
from farehouse.operators.conform import align_to_schema
from farehouse.operators.rules import DEFAULT_RULES, QualityRules, prepare_valid_trips
from farehouse.operators.spans import merge_spans, build_bucketed_spans
from farehouse.runtime import broadcast_if_small, create_local_dataframe, materialize
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.batches import (
    Batch,
    get_or_create_daily_table,
    get_or_create_monthly_table,
    stage_by_day,
    stage_by_month,
    stage_new_rows,
    start_stream,
    read_overlapping_days,
)

HOURLY_FLOW_TABLE = "live.zone_hourly_flow"
SLIDING_REVENUE_TABLE = "live.borough_sliding_revenue"
BUSY_SESSIONS_TABLE = "live.zone_busy_spells"
BILLING_ENTRIES_TABLE = "live.billing_entries"
REVERSAL_ALERTS_TABLE = "live.reversal_alerts"

_QUARTER_HOUR = 15 * MINUTE
_NUM_SALT_BUCKETS = 16
_SPAN_COLUMNS = ("location_id", "first", "last", "events")
_SESSION_COLUMNS = ("location_id", "first_pickup", "last_pickup", "trips")

# Maps each day to the [min start, max end] of the sessions starting on it, in epoch microseconds.
DailyTimeRanges = dict[str, list[int]]


def track_hourly_flow(
    warehouse: Warehouse,
    raw: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain departure and arrival counts of valid trips per location and clock hour."""

    def aggregate_flow(df: DataFrame) -> DataFrame:
        hour_cols = {
            event: time_slot(f"{event}_datetime", HOUR)
            for event in ("pickup", "dropoff")
        }
        events_df = (
            prepare_valid_trips(df, rules)
            .withColumns(hour_cols)
            .selectExpr(
                "stack(2, pickup_location_id, pickup, -1, dropoff_location_id, dropoff, 1)"
                " AS (location_id, hour_start, inflow)"
            )
        )
        flows_df = events_df.groupBy("location_id", "hour_start").agg(
            expr("count_if(inflow < 0) AS departures"),
            expr("count_if(inflow > 0) AS arrivals"),
            expr("sum(inflow) AS net_inflow"),
        )
        return flows_df.withColumn("hour_start", slot_start("hour_start", HOUR))

    return _start_incremental_aggregation(
        warehouse,
        HOURLY_FLOW_TABLE,
        raw,
        aggregate_flow,
        ["location_id", "hour_start"],
        every,
    )


def track_sliding_revenue(
    warehouse: Warehouse,
    raw: DataFrame,
    zones: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain trips and revenue per pickup borough in one-hour windows sliding every 15 minutes.

    The zone lookup is read once, when the stream starts.
    """
    boroughs_df = broadcast_if_small(
        zones.selectExpr("locationid AS pickup_location_id", "borough")
    )

    def aggregate_revenue(df: DataFrame) -> DataFrame:
        # Pre-aggregate by quarter hour to avoid exploding every trip into four windows.
        quarter_hour_df = (
            prepare_valid_trips(df, rules)
            .join(boroughs_df, "pickup_location_id", "left")
            .fillna(UNKNOWN_BOROUGH, ["borough"])
            .groupBy(
                "borough", time_slot("pickup_datetime", _QUARTER_HOUR).alias("quarter")
            )
            .agg(
                expr("count(*) AS trips"), F.sum(cents("total_amount")).alias("billed")
            )
        )
        return (
            quarter_hour_df.selectExpr(
                "*", "explode(sequence(quarter - 3, quarter)) AS opening"
            )
            .groupBy(
                "borough", slot_start("opening", _QUARTER_HOUR).alias("window_start")
            )
            .agg(
                expr("sum(trips) AS trips"),
                cents_to_dollars("sum(billed)").alias("revenue"),
            )
        )

    return _start_incremental_aggregation(
        warehouse,
        SLIDING_REVENUE_TABLE,
        raw,
        aggregate_revenue,
        ["borough", "window_start"],
        every,
    )


def track_busy_spells(
    warehouse: Warehouse,
    raw: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    gap: timedelta = timedelta(minutes=10),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain per-location sessions of valid pickups that are at most ``gap`` apart.

    A late-arriving trip may bridge two stored sessions, which are then merged. Sessions are
    partitioned by start date, and the table metadata records each partition's time range, so a
    micro-batch reads and rewrites only the affected partitions.
    """
    keys = ["location_id"]

    def sessionize(df: DataFrame) -> DataFrame:
        pickups_df = prepare_valid_trips(df, rules).withColumnRenamed(
            "pickup_location_id", "location_id"
        )
        spans_df = build_bucketed_spans(pickups_df, keys, "pickup_datetime", gap)
        return merge_spans(spans_df, keys, gap).toDF(*_SESSION_COLUMNS)

    table = get_or_create_daily_table(
        warehouse, BUSY_SESSIONS_TABLE, sessionize(_create_empty_dataframe(raw))
    )

    def process_batch(batch: Batch) -> None:
        if not batch.is_new_to(table):
            return
        sessions_df, time_ranges = materialize(
            sessionize(batch.rows)
        ), table.notes().get("extents", {})
        updated_ranges = _collect_daily_time_ranges(sessions_df)
        affected_days = _find_days_within_gap(
            time_ranges, updated_ranges, to_micros(gap)
        )
        if affected_days:
            spans_df = (
                table.read(affected_days)
                .select(*_SESSION_COLUMNS)
                .union(sessions_df)
                .toDF(*_SPAN_COLUMNS)
            )
            sessions_df = materialize(
                merge_spans(spans_df, keys, gap).toDF(*_SESSION_COLUMNS)
            )
            updated_ranges = _collect_daily_time_ranges(sessions_df)
        time_ranges = {
            day: time_ranges[day] for day in time_ranges.keys() - affected_days
        } | updated_ranges
        load = stage_by_day(table, sessions_df, "first_pickup")
        batch.publish(
            table, load, replacing=affected_days, notes={"extents": time_ranges}
        )

    return start_stream(warehouse, BUSY_SESSIONS_TABLE, raw, process_batch, every)


def raise_reversal_alerts(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append an alert once a trip has both a charge and a refund of at most that amount.

    Deduplicated charges and refunds are stored in a state table. An alert is emitted by the
    micro-batch that completes the charge-refund pair.
    """
    time_col = "pickup_datetime"
    empty_df = billing_entries(_create_empty_dataframe(raw))
    entries_table = get_or_create_monthly_table(
        warehouse, BILLING_ENTRIES_TABLE, empty_df
    )
    alerts_table = get_or_create_monthly_table(
        warehouse, REVERSAL_ALERTS_TABLE, _find_new_reversals(empty_df, empty_df)
    )

    def process_batch(batch: Batch) -> None:
        if not batch.is_new_to(entries_table):
            return
        new_loads = stage_new_rows(
            entries_table, billing_entries(batch.rows).distinct(), time_col
        )
        # Publish alerts first: until the entries are published, a replay still sees them as new.
        if batch.is_new_to(alerts_table):
            new_df = reduce(DataFrame.union, (load.read() for load in new_loads))
            existing_df = read_overlapping_days(entries_table, *new_loads)
            batch.publish(
                alerts_table,
                stage_by_month(
                    alerts_table, _find_new_reversals(existing_df, new_df), time_col
                ),
            )
        batch.publish(entries_table, *new_loads)

    return start_stream(warehouse, REVERSAL_ALERTS_TABLE, raw, process_batch, every)


def _create_empty_dataframe(stream_df: DataFrame) -> DataFrame:
    return create_local_dataframe(stream_df.sparkSession, [], stream_df.schema)


def _start_incremental_aggregation(
    warehouse: Warehouse,
    table_name: str,
    raw: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that merges each micro-batch's aggregates into a table.

    The last key must be a timestamp column, and all non-key columns must be additive.
    """
    time_col = keys[-1]
    empty_df = aggregate(_create_empty_dataframe(raw))
    sum_exprs = [
        expr(f"sum({column}) AS {column}")
        for column in empty_df.columns
        if column not in keys
    ]
    table = get_or_create_daily_table(warehouse, table_name, empty_df)

    def process_batch(batch: Batch) -> None:
        if not batch.is_new_to(table):
            return
        batch_totals_df = materialize(aggregate(batch.rows))
        # Safe to collect: only valid trips are aggregated, giving about one row per day in the period.
        days = [
            day
            for (day,) in batch_totals_df.selectExpr(f"string(date({time_col}))")
            .distinct()
            .collect()
        ]
        merged_df = (
            table.read(days)
            .drop("fecha")
            .union(batch_totals_df)
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        load = stage_by_day(
            table, align_to_schema(merged_df, empty_df.schema), time_col
        )
        batch.publish(table, load, replacing=days)

    return start_stream(warehouse, table_name, raw, process_batch, every)


def _collect_daily_time_ranges(sessions_df: DataFrame) -> DailyTimeRanges:
    by_day = sessions_df.groupBy(expr("string(date(first_pickup))"))
    ranges_df = by_day.agg(
        F.min(epoch_micros("first_pickup")), F.max(epoch_micros("last_pickup"))
    )
    return {day: [start, end] for day, start, end in ranges_df.collect()}


def _find_days_within_gap(
    stored_ranges: DailyTimeRanges, new_ranges: DailyTimeRanges, gap: int
) -> set[str]:
    return {
        day
        for day, (stored_start, stored_end) in stored_ranges.items()
        if any(
            start - gap <= stored_end and stored_start <= end + gap
            for start, end in new_ranges.values()
        )
    }


def _find_new_reversals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return matching charge-refund pairs in which at least one entry is new.

    The join key is salted to spread a trip's charges across tasks. Refunds are rare, so they are
    replicated to every salt bucket.
    """
    entries_df = existing_df.selectExpr("*", "false AS is_new").union(
        new_df.selectExpr("*", "true")
    )
    charges_df = entries_df.filter("total_amount > 0").selectExpr(
        *BILLED_TRIP_KEY,
        f"pmod(hash(total_amount), {_NUM_SALT_BUCKETS}) AS salt",
        "total_amount AS charged",
        "is_new AS new_charge",
    )
    refunds_df = entries_df.filter("total_amount < 0").selectExpr(
        *BILLED_TRIP_KEY,
        f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1})) AS salt",
        "-total_amount AS refunded",
        "is_new AS new_refund",
    )
    return (
        charges_df.join(refunds_df, [*BILLED_TRIP_KEY, "salt"])
        .filter("refunded <= charged AND (new_charge OR new_refund)")
        .selectExpr(
            *BILLED_TRIP_KEY, "charged", "refunded", "charged = refunded AS is_full"
        )
    )
