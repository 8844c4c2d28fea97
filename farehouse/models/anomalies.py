"""Anomaly scoring for raw trips, to detect meter faults and fraud."""

from pyspark.sql import DataFrame

from farehouse.functions.times import duration_minutes_sql
from farehouse.operators.conform import nans_to_nulls
from farehouse.operators.percentiles import low_cardinality_percentiles
from farehouse.operators.rules import DEFAULT_RULES, QualityRules
from farehouse.runtime import broadcast_if_small
from farehouse.schemas import DROPOFF, PICKUP

_DISTANCE_BAND = "floor(2 * ln(trip_distance))"

# Each signal is a ratio of two positive values, defined as (numerator, denominator,
# broad peer group key, additional key for the close peer group).
_SIGNALS = {
    "pace": ("minutes", "trip_distance", "floor(ln(trip_distance))", _DISTANCE_BAND),
    "fare": ("fare_amount", "trip_distance", _DISTANCE_BAND, "ratecodeid"),
    "detour": ("trip_distance", "1", "pulocationid", "dolocationid"),
    "markup": ("total_amount", "fare_amount", "floor(ln(fare_amount))", "payment_type"),
}
_PEER_GROUP_LEVELS = ("all", "broad", "close")
# Group size at which a peer group's statistics get the same weight as its parent group's.
_SHRINKAGE_PRIOR_COUNT = 12
# Log ratios are quantized in 1% steps. The spread within a peer group is floored at 5%.
_STEPS, _MIN_SPREAD = 100, 5
_QUARTILES = {"q1": 25, "q2": 50, "q3": 75}
_IQR_PER_STDDEV = 1.349
_OUTPUT_COLUMNS = (
    "coalesce(vendorid, 0) AS vendor_id",
    f"{PICKUP} AS pickup_datetime",
    "pulocationid AS pickup_location_id",
    "dolocationid AS dropoff_location_id",
    "trip_distance",
    "minutes",
    "fare_amount",
    "total_amount",
)


def trip_anomaly_scores(
    raw_df: DataFrame, threshold: float = 6, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return every raw row with a robust z-score per signal, their L2 norm, and the main signal.

    Each signal compares the trip with its peer group's median and quartiles, which are robust to
    outliers. Pace and fare per mile are compared across similar distances, distance within the same
    route, and the total-to-fare ratio across similar fares. Statistics of smaller groups are shrunk
    more towards the parent group's, so even a trip with no close peers gets a score.

    A signal is null if any input is missing, infinite or non-positive. ``unscored`` lists those
    inputs, and the score uses the remaining signals. ``is_valid`` indicates whether the row passes
    the quality rules, so valid anomalies are the ones the rules miss.
    """
    input_cols = sorted(
        {column for signal in _SIGNALS.values() for column in signal[:2]} - {"1"}
    )
    invalid_inputs_sql = ", ".join(
        f"if({_is_positive_finite(column)}, NULL, '{column}')" for column in input_cols
    )
    minutes_sql = duration_minutes_sql(PICKUP, DROPOFF)
    with_duration_df = nans_to_nulls(raw_df).selectExpr(
        "*", f"{minutes_sql} AS minutes"
    )
    base_exprs = [
        *_OUTPUT_COLUMNS,
        f"({rules.all_tests()}) IS TRUE AS is_valid",
        f"nullif(concat_ws(',', {invalid_inputs_sql}), '') AS unscored",
    ]
    signals_df = with_duration_df.selectExpr(
        *base_exprs, *(expr for name in _SIGNALS for expr in _signal_exprs(name))
    )
    base_cols = signals_df.columns[: len(base_exprs)]
    peer_stats_df = broadcast_if_small(_compute_peer_stats(signals_df))

    for group in (
        f"{name}_{level}" for name in _SIGNALS for level in _PEER_GROUP_LEVELS
    ):
        group_stats_df = peer_stats_df.toDF(
            group, f"{group}_say", f"{group}_usual", f"{group}_spread"
        )
        signals_df = signals_df.join(group_stats_df, group, "left")
    z_score_exprs = (
        f"({name} - {_shrink_statistic(name, 'usual')}) / {_shrink_statistic(name, 'spread')} AS {name}_z"
        for name in _SIGNALS
    )
    sum_squares_sql = " + ".join(f"coalesce(pow({name}_z, 2), 0)" for name in _SIGNALS)
    magnitudes_sql = ", ".join(
        f"if({name}_z IS NULL, NULL, struct(abs({name}_z) AS size, '{name}' AS name))"
        for name in _SIGNALS
    )
    return signals_df.selectExpr(*base_cols, *z_score_exprs).selectExpr(
        "*",
        f"sqrt({sum_squares_sql}) AS anomaly_score",
        f"greatest({magnitudes_sql}).name AS main_signal",
        f"sqrt({sum_squares_sql}) > {threshold} AS is_anomaly",
    )


def _is_positive_finite(expr: str) -> str:
    return f"{expr} > 0 AND {expr} < double('inf')"


def _signal_exprs(name: str) -> list[str]:
    """Build SQL for a signal's quantized log ratio and its peer group key at each level."""
    numerator, denominator, *group_exprs = _SIGNALS[name]
    log_ratio_sql = f"int(rint({_STEPS} * (ln({numerator}) - ln({denominator}))))"
    keys = (
        ", ".join([f"'{name} {level}'", *group_exprs[:n]])
        for n, level in enumerate(_PEER_GROUP_LEVELS)
    )
    return [
        f"if({_is_positive_finite(numerator)} AND {_is_positive_finite(denominator)}, {log_ratio_sql}, NULL) AS {name}",
        *(
            f"xxhash64({key}) AS {name}_{level}"
            for key, level in zip(keys, _PEER_GROUP_LEVELS)
        ),
    ]


def _shrink_statistic(name: str, statistic: str) -> str:
    """Build SQL that shrinks each peer group's statistic towards its parent group's estimate."""
    estimate_sql = f"{name}_{_PEER_GROUP_LEVELS[0]}_{statistic}"
    for group in (f"{name}_{level}" for level in _PEER_GROUP_LEVELS[1:]):
        estimate_sql = (
            f"({group}_say * {group}_{statistic} + (1 - {group}_say) * {estimate_sql})"
        )
    return estimate_sql


def _compute_peer_stats(signals_df: DataFrame) -> DataFrame:
    """Compute each peer group's weight (``say``), median and spread for all signals in one pass."""
    key_value_pairs = [
        f"{name}_{level}, {name}" for name in _SIGNALS for level in _PEER_GROUP_LEVELS
    ]
    unpivoted_df = signals_df.selectExpr(
        f"stack({len(key_value_pairs)}, {', '.join(key_value_pairs)}) AS (peers, value)"
    )
    counts_df = unpivoted_df.dropna().groupBy("peers", "value").count()
    quartiles_df = low_cardinality_percentiles(
        counts_df, ["peers"], "value", _QUARTILES
    )
    spread_sql = f"greatest((q3 - q1) / {_IQR_PER_STDDEV}d, {_MIN_SPREAD}) AS spread"
    return quartiles_df.selectExpr(
        "peers",
        f"1 / (1 + pow({_SHRINKAGE_PRIOR_COUNT} / n, 2)) AS say",
        "q2",
        spread_sql,
    )
