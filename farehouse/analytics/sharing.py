"""Count trips that could have shared a cab, without enumerating pairs in a self-join.

Two trips match if they have the same route, start within the maximum wait of each other, and their
passengers fit in one cab. Counts over a time range are the difference of two running sums, computed
in two passes so that a window partition holds at most a few seconds of timestamps or a few hours of
per-second aggregates. The first pass handles boundary cases, where pickup seconds are exactly the
maximum wait apart and fractional seconds decide the match. The second pass counts the remaining
matches from per-second aggregates.

With integer passenger counts, the capacity check would need one running sum per party size, but
meters also record fractional counts. Sizes are therefore encoded in base 4, and the comparison
"size <= free seats" is decomposed by the most significant digit that decides it. Each digit
position is a level with three running sums, and a party appears only at levels where it has digits.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, pmod, when, zeroifnull

from farehouse.functions.times import SECOND, epoch_micros, time_slot
from farehouse.schemas import ROUTE_COLUMNS
from farehouse.shuffles import (
    repartition_by_keys,
    group_by_input_partition,
    estimate_num_partitions,
)

# Fixed-point scale at which every double >= 1 is an exact integer.
_UNITS_PER_SEAT = 2**52
_WAITS_PER_BLOCK = 24


def shareable_trips(
    trips: DataFrame, wait_seconds: int = 300, seats: int = 4
) -> DataFrame:
    """Count total trips, shareable pairs and trips with at least one match for each route.

    Two parties fit if the sum of their unrounded sizes, as a double, is at most ``seats``.
    """
    if wait_seconds < 1 or not 1 <= seats < 256:
        raise ValueError(
            "the wait must be a second or more, and a cab has 1 to 255 seats"
        )
    num_partitions = estimate_num_partitions(trips)
    per_second_counts = _aggregate_trips_per_second(
        trips, wait_seconds, seats, num_partitions
    )
    match_counts = _count_matches_across_seconds(
        per_second_counts, wait_seconds, seats, num_partitions
    )
    non_self_matches = f"(fitting - int(2 * party <= {_max_capacity_units(seats)}))"
    return match_counts.groupBy(*ROUTE_COLUMNS).agg(
        expr("sum(count) AS trips"),
        expr(
            f"sum(edge_partners + cast(count AS decimal(18,0)) * {non_self_matches}) div 2 AS pairs"
        ),
        expr(f"sum(if({non_self_matches} > 0, count, paired_at_edge)) AS shareable"),
    )


def _aggregate_trips_per_second(
    trips: DataFrame, wait_seconds: int, seats: int, num_partitions: int | None
) -> DataFrame:
    """Count trips and boundary matches by route, second, ``party`` size and ``mid`` flag.

    ``mid`` marks pickups with a fractional second. Fractions only need comparing when both pickups
    have one, so only those rows are replicated to the seconds ``wait_seconds`` earlier and later.
    """
    group_keys = [*ROUTE_COLUMNS, "second", "mid"]
    party_units_sql = f"bigint(least(passenger_count, {seats + 1}) * {_UNITS_PER_SEAT})"
    pickups = (
        trips.select(
            *ROUTE_COLUMNS,
            time_slot("pickup_datetime", SECOND).alias("second"),
            pmod(epoch_micros("pickup_datetime"), lit(SECOND)).alias("fraction"),
            expr(
                f"greatest({party_units_sql}, {_max_capacity_units(seats) % _UNITS_PER_SEAT + 1}) AS party"
            ),
        )
        .selectExpr("*", "explode(if(fraction = 0, array(0), array(-1, 0, 1))) AS side")
        .withColumns(
            {
                "second": expr(f"second - side * {wait_seconds}"),
                "mid": expr("fraction > 0"),
            }
        )
        .withColumn("position", expr(f"side * {SECOND} + fraction"))
    )
    pickup_counts = (
        group_by_input_partition(
            pickups, [*group_keys, "side", "position", "party"], num_partitions
        )
        .count()
        .withColumn("offered", expr("if(side = 0, 0, count)"))
    )
    return (
        _with_compatible_trip_count(
            pickup_counts, group_keys, SECOND, seats, num_partitions
        )
        .filter("side = 0")
        .groupBy(*group_keys, "party")
        .agg(
            expr("sum(count) AS count"),
            expr("sum(cast(count AS decimal(18,0)) * fitting) AS edge_partners"),
            expr("sum(if(fitting > 0, count, 0)) AS paired_at_edge"),
        )
    )


def _count_matches_across_seconds(
    per_second_counts: DataFrame,
    wait_seconds: int,
    seats: int,
    num_partitions: int | None,
) -> DataFrame:
    """Add ``fitting``, the count of matches within the wait regardless of fractional seconds.

    Each route is partitioned into time blocks, and each row is replicated to every block that may
    contain a match. ``mid`` rows get a synthetic fraction that increases with time, so two of them
    exactly ``wait_seconds`` apart fall just out of range. This avoids double counting pairs already
    compared in the boundary pass.
    """
    block_seconds = _WAITS_PER_BLOCK * wait_seconds
    units_per_second = block_seconds + 2 * wait_seconds + 1
    bounds = (f"second - {wait_seconds}", f"second + {wait_seconds}")
    first_block, last_block = (
        f"({bound} - pmod({bound}, {block_seconds})) div {block_seconds}"
        for bound in bounds
    )
    replicated = (
        per_second_counts.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS block"
        )
        .withColumn("second", expr(f"second - block * {block_seconds}"))
        .withColumn(
            "position",
            expr(
                f"second * {units_per_second} + if(mid, second + {wait_seconds + 1}, 0)"
            ),
        )
        .withColumn("offered", col("count"))
    )
    match_counts = _with_compatible_trip_count(
        replicated,
        [*ROUTE_COLUMNS, "block"],
        wait_seconds * units_per_second,
        seats,
        num_partitions,
    )
    return match_counts.filter(f"second BETWEEN 0 AND {block_seconds - 1}")


def _max_capacity_units(seats: int) -> int:
    """Return the largest fixed-point sum of party sizes that rounds to ``seats`` as a double."""
    return seats * _UNITS_PER_SEAT + int(math.ulp(seats) / 2 * _UNITS_PER_SEAT)


def _with_compatible_trip_count(
    df: DataFrame,
    partition_keys: Sequence[str],
    max_offset: int,
    seats: int,
    num_partitions: int | None,
) -> DataFrame:
    """Add ``fitting``, the number of ``offered`` trips that fit in each row's free seats.

    Only trips within ``max_offset`` of the row's ``position`` are counted.
    """
    time_window = Window.partitionBy(*partition_keys, "unit", "prefix").orderBy(
        "position"
    )
    through_range_end = time_window.rangeBetween(Window.unboundedPreceding, max_offset)
    before_range_start = time_window.rangeBetween(
        Window.unboundedPreceding, -max_offset - 1
    )
    match_count = lit(0)
    for digit in (1, 2, 3):
        compatible_count = expr(f"sum(if(needs BETWEEN 1 AND {digit}, offered, 0))")
        count_in_range = compatible_count.over(through_range_end) - zeroifnull(
            compatible_count.over(before_range_start)
        )
        match_count = when(expr(f"free = {digit}"), count_in_range).otherwise(
            match_count
        )
    digit_levels = _explode_digit_levels(
        repartition_by_keys(df, partition_keys, num_partitions), seats
    ).withColumn("fitting", match_count)
    return digit_levels.groupBy(df.columns).agg(expr("sum(fitting) AS fitting"))


def _explode_digit_levels(df: DataFrame, seats: int) -> DataFrame:
    """Explode rows by base-4 place value (``unit``) and higher-order digits (``prefix``).

    Prefixes come from both the party size and its free seats. Among rows with the same ``unit`` and
    ``prefix``, a party fits if its ``needs`` digit is at most the other row's ``free`` digit.
    """
    capacity = _max_capacity_units(seats)
    units = [
        4**exponent
        for exponent in range(capacity.bit_length())
        if 4**exponent < seats * _UNITS_PER_SEAT
    ]
    integer_party_units = [
        unit
        for unit in units
        if not capacity % _UNITS_PER_SEAT < unit < min(_UNITS_PER_SEAT, units[-1])
    ]
    all_units_sql, integer_units_sql = (
        f"array({', '.join(f'{unit}L' for unit in unit_list)})"
        for unit_list in (units, integer_party_units)
    )
    return (
        df.selectExpr(
            "*",
            f"greatest({capacity} - party, 0) AS room",
            f"explode(if(party % {_UNITS_PER_SEAT} = 0, {integer_units_sql}, {all_units_sql})) AS unit",
        )
        .selectExpr("*", "party div (4 * unit) AS own", "room div (4 * unit) AS other")
        .selectExpr(
            "*", "explode(if(own = other, array(own), array(own, other))) AS prefix"
        )
        .selectExpr(
            *df.columns,
            "unit",
            "prefix",
            "if(prefix = own, (party % (4 * unit) + unit - 1) div unit, 0) AS needs",
            "if(prefix = other, room % (4 * unit) div unit, 0) AS free",
        )
        .filter(f"unit = {units[-1]} OR needs > 0 OR free > 0")
    )
