"""Daily pickup demand forecasting."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, dayofweek, expr

from farehouse.runtime import materialize

# Pseudo-count for smoothing a location's weekly pattern towards the citywide pattern.
_PRIOR_TRIPS = 200


def zone_demand_forecast(
    trips: DataFrame,
    start: date,
    horizon_days: int = 28,
    pattern_half_life: float = 180,
    level_half_life: float = 14,
) -> DataFrame:
    """Return forecast and actual daily pickups per location from ``start``, fitted on earlier trips.

    The forecast is the location's weekday baseline times the ratio of recent citywide demand to the
    citywide baseline. Both use exponential decay, with the given half-lives in days.
    Days with no trips citywide are treated as missing data and do not lower the forecast.
    """
    daily_df = materialize(
        trips.filter(f"fecha < date_add(DATE '{start}', {horizon_days})")
        .groupBy(expr("pickup_location_id AS location_id"), "fecha")
        .agg(expr("count(*) AS trips"))
    )
    age_sql = f"datediff(DATE '{start}', fecha)"
    history_df = daily_df.filter(f"{age_sql} > 0").selectExpr(
        "*",
        "dayofweek(fecha) AS weekday",
        f"pow(0.5, {age_sql} / {pattern_half_life}) AS weight",
        f"pow(0.5, {age_sql} / {level_half_life}) AS recency",
    )
    weekday_sums_sql = ", ".join(
        f"sum(if(weekday = {day}, weight * trips, 0))" for day in range(1, 8)
    )
    location_totals_df = history_df.groupBy("location_id").agg(
        expr("sum(weight * trips) AS total"),
        expr(f"array({weekday_sums_sql}) AS by_weekday"),
    )
    horizon_sql = f"explode(sequence(DATE '{start}', date_add(DATE '{start}', {horizon_days - 1}))) AS fecha"
    share_sql = f"(by_weekday[weekday - 1] + {_PRIOR_TRIPS} * city_share) / (total + {_PRIOR_TRIPS})"
    return (
        location_totals_df.selectExpr("*", horizon_sql)
        .withColumn("weekday", dayofweek("fecha"))
        .join(broadcast(_city_weekday_profile(history_df)), "weekday", "left")
        .join(daily_df.filter(f"{age_sql} <= 0"), ["location_id", "fecha"], "left")
        .selectExpr(
            "location_id",
            "fecha",
            "coalesce(trips, 0) AS actual_trips",
            f"coalesce(level * total * {share_sql} / exposure, 0) AS forecast_trips",
        )
    )


def _city_weekday_profile(history_df: DataFrame) -> DataFrame:
    """Return each weekday's weighted day count and trip share, plus the city level (max 7 rows)."""
    daily_df = history_df.groupBy("fecha", "weekday", "weight", "recency").agg(
        expr("sum(trips) AS trips")
    )
    weekday_df = daily_df.groupBy("weekday").agg(
        expr("sum(weight) AS exposure"),
        expr("sum(weight * trips) AS usual"),
        expr("sum(recency * trips) AS lately"),
        expr("sum(recency) * sum(weight * trips) / sum(weight) AS expected_lately"),
    )
    summary_df = weekday_df.selectExpr(
        "collect_list(struct(weekday, exposure, usual)) AS week",
        "sum(usual) AS all_week",
        "try_divide(sum(lately), sum(expected_lately)) AS level",
    )
    return summary_df.selectExpr("*", "inline(week)").selectExpr(
        "weekday", "exposure", "usual / all_week AS city_share", "level"
    )
