"""Reports on taxi demand by time and location."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, hour

from farehouse.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    epoch_micros,
    to_micros,
    slot_start,
    weekday,
)
from farehouse.runtime import materialize
from farehouse.shuffles import (
    repartition_by_keys,
    group_by_input_partition,
    estimate_num_partitions,
)

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Compute trips, trips per service day and mean speed by pickup location, weekday and hour."""
    group_keys = ["pickup_location_id", "dia_semana", "pickup_hour"]
    with_time_parts = trips.withColumns(
        {"dia_semana": weekday("fecha"), "pickup_hour": hour("pickup_datetime")}
    )
    # Grouping sets produce both the per-group totals and the dates with trips in a single scan.
    aggregates = materialize(
        with_time_parts.groupingSets(
            [group_keys, ["dia_semana", "fecha"]], *group_keys, "fecha"
        ).agg(
            expr("count(*) AS trips"),
            expr("sum(trip_distance) / (sum(minutes) / 60) AS mean_mph"),
        )
    )
    days_per_weekday = (
        aggregates.filter("fecha IS NOT NULL").groupBy("dia_semana").count()
    )
    return (
        aggregates.filter("fecha IS NULL")
        .join(broadcast(days_per_weekday), "dia_semana")
        .selectExpr(*group_keys, "trips", "trips / count AS trips_per_day", "mean_mph")
    )


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached.

    Concurrency is a running sum of start and end events. Trips are split at midnight so every day
    starts from zero. The sum is computed within each minute, then across the day's 1,440 minutes.
    """
    intervals = trips.select(
        epoch_micros("pickup_datetime").alias("start"),
        epoch_micros("dropoff_datetime").alias("stop"),
    )
    deltas = (
        intervals.selectExpr(
            "*", f"explode(sequence(start div {DAY}, (stop - 1) div {DAY})) AS day"
        )
        .withColumn("start", expr(f"greatest(start, day * {DAY})"))
        .selectExpr("day", "stack(2, start, 1, stop, -1) AS (instant, step)")
        .filter(f"instant < (day + 1) * {DAY}")
        .groupBy("instant")
        .agg(expr("sum(step) AS step"))
        .selectExpr("*", f"instant div {MINUTE} AS minute")
    )
    # Negate the timestamp so that max() breaks ties on level by choosing the earliest one.
    minute_peaks = (
        deltas.selectExpr(
            "*", "sum(step) OVER (PARTITION BY minute ORDER BY instant) AS level"
        )
        .groupBy("minute")
        .agg(
            expr("sum(step) AS step"),
            expr("max(struct(level, -instant AS earliness)) AS top"),
        )
        .selectExpr("*", f"minute div {DAY // MINUTE} AS day")
    )
    starting_level_sql = "sum(step) OVER (PARTITION BY day ORDER BY minute) - step"
    daily_peaks = (
        minute_peaks.selectExpr(
            "day", f"{starting_level_sql} + top.level AS level", "top.earliness"
        )
        .groupBy("day")
        .agg(expr("max(struct(level, earliness)) AS top"))
    )
    return daily_peaks.select(
        expr("date_from_unix_date(int(day)) AS fecha"),
        expr("top.level AS peak_trips"),
        slot_start("-top.earliness", 1).alias("peak_at"),
    )


def wait_for_next_pickup(
    trips: DataFrame, max_wait: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count dropoffs with a later pickup within ``max_wait``, with mean wait, by location and hour.

    This is an as-of join implemented as two windows to avoid skew from busy locations or hours.
    The first finds the next pickup within the dropoff's own tick (at most one second). The second
    runs over the ticks in a time bucket of width ``max_wait``. Each pickup also emits an ``echo``
    event, a copy shifted back by ``max_wait``, so a bucket can look up the next one's first pickup.
    """
    max_wait_micros = to_micros(max_wait)
    tick_micros = math.gcd(max_wait_micros, SECOND)
    num_partitions = estimate_num_partitions(trips)
    bucket_start = expr(f"tick - pmod(tick, {max_wait_micros})")
    tick_stats = _aggregate_waits_per_tick(
        trips, max_wait_micros, tick_micros, num_partitions
    ).withColumn("slot", bucket_start)
    bucket_window = Window.partitionBy("location_id", "slot").orderBy(desc("tick"))
    next_pickup = coalesce(
        F.min("first_pickup").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        F.min("first_echo").over(bucket_window.rowsBetween(*_UNBOUNDED_FRAME))
        + max_wait_micros,
    )
    # A pickup in the tick exactly max_wait later matches only if its shifted copy is at or before
    # the dropoff.
    within_max_wait = f"next < {max_wait_micros} OR (next < {max_wait_micros + tick_micros} AND echoed)"
    return (
        repartition_by_keys(tick_stats, ["location_id", "slot"], num_partitions)
        .withColumn("next", next_pickup - col("tick"))
        .filter("arrivals > 0")
        .withColumn(
            "wait",
            expr(f"CASE WHEN served THEN 0 WHEN {within_max_wait} THEN next END"),
        )
        .groupBy("location_id", hour(slot_start("tick", 1)).alias("dropoff_hour"))
        .agg(
            expr("sum(arrivals) AS arrivals"),
            expr("sum(if(wait IS NULL, 0, arrivals)) AS followed"),
            expr(f"sum(double(arrivals) * wait + offsets) / {MINUTE} AS minutes"),
        )
        .selectExpr(
            "* EXCEPT (minutes)", "try_divide(minutes, followed) AS mean_wait_minutes"
        )
    )


def _aggregate_waits_per_tick(
    trips: DataFrame, max_wait_micros: int, tick_micros: int, num_partitions: int | None
) -> DataFrame:
    """Aggregate dropoffs by location, ``tick`` and the ``served`` and ``echoed`` flags.

    ``served`` means a later pickup falls in the same tick. ``echoed`` means the tick has a shifted
    pickup (``echo``) at or before the dropoff. ``offsets`` sums the waits of served dropoffs, or
    otherwise the non-positive offsets from each dropoff back to the tick start. Each row also
    includes the earliest pickup and earliest shifted pickup in its group.
    """
    with_micros = trips.withColumns(
        {
            "start": epoch_micros("pickup_datetime"),
            "stop": epoch_micros("dropoff_datetime"),
        }
    )
    events = with_micros.selectExpr(f"""stack(3,
            dropoff_location_id, stop, 'dropoff',
            pickup_location_id, start, 'pickup',
            pickup_location_id, start - {max_wait_micros}, 'echo'
        ) AS (location_id, instant, kind)""")
    event_stats = group_by_input_partition(
        events, ["location_id", "instant"], num_partitions
    ).agg(
        expr("count_if(kind = 'dropoff') AS arrivals"),
        expr("if(any(kind = 'pickup'), instant, NULL) AS pickup"),
        expr("if(any(kind = 'echo'), instant, NULL) AS echo"),
    )
    tick_window = Window.partitionBy("location_id", "tick").orderBy(desc("instant"))
    with_tick = event_stats.withColumn(
        "tick", expr(f"instant - pmod(instant, {tick_micros})")
    )
    with_next_pickup = repartition_by_keys(
        with_tick, ["location_id", "tick"], num_partitions
    ).withColumns(
        {
            "next": F.min("pickup").over(
                tick_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "echoed": F.min("echo").over(tick_window.rowsBetween(*_UNBOUNDED_FRAME))
            <= col("instant"),
        }
    )
    return with_next_pickup.groupBy(
        "location_id", "tick", expr("next IS NOT NULL AS served"), "echoed"
    ).agg(
        expr("sum(arrivals) AS arrivals"),
        expr("sum(arrivals * (coalesce(next, tick) - instant)) AS offsets"),
        expr("min(pickup) AS first_pickup"),
        expr("min(echo) AS first_echo"),
    )
