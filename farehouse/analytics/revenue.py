"""Revenue reports. Each report sums whole cents in a single pass over the trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, month, zeroifnull

from farehouse.functions.labels import month_label
from farehouse.functions.numbers import cents, code, cents_to_dollars, sum_of_amounts
from farehouse.functions.times import date_parts
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.schemas import ROUTE_COLUMNS

UNKNOWN_BOROUGH = "Desconocido"


def revenue_rollup(trips: DataFrame) -> DataFrame:
    """Roll up trips and revenue by year, month, vendor and rate code.

    ``depth`` is the number of grouping keys used at the row's rollup level.
    """
    group_keys = {
        "anio": F.year("fecha"),
        "mes": month("fecha"),
        "vendor_id": zeroifnull(code("vendorid")),
        "ratecode_id": zeroifnull(code("ratecodeid")),
    }
    amount_columns = {
        "fares": "fare_amount",
        "tips": "tip_amount",
        "tolls": "tolls_amount",
        "revenue": "total_amount",
    }
    # Pre-aggregate because a rollup replicates each input row once per grouping level.
    pre_aggregated = (
        trips.withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS trips"),
            *(
                F.sum(cents(column)).alias(name)
                for name, column in amount_columns.items()
            ),
        )
    )
    rolled_up = pre_aggregated.rollup(*group_keys).agg(
        expr(f"{len(group_keys)} - bit_count(grouping_id()) AS depth"),
        expr("sum(trips) AS trips"),
        *(cents_to_dollars(f"sum({name})").alias(name) for name in amount_columns),
    )
    return rolled_up.select("depth", *group_keys, "trips", *amount_columns)


def daily_revenue_trend(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return trips and revenue for every day in ``period``, with 7-day average and YTD revenue."""
    daily_totals = trips.groupBy("fecha").agg(
        expr("count(*) AS trips"), F.sum(cents("total_amount")).alias("billed")
    )
    date_spine = trips.sparkSession.range(
        0, (period.end - period.start).days, 1, 1
    ).selectExpr(f"date_add(DATE '{period.start}', int(id))", "0", "0")
    with_moving_average = (
        daily_totals.union(date_spine)
        .selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(expr("date_add(fecha, days_later) AS fecha"))
        .agg(
            expr("sum(if(days_later = 0, trips, 0)) AS trips"),
            expr("sum(if(days_later = 0, billed, 0)) AS billed"),
            expr("sum(billed) / 100 / (max(days_later) + 1) AS revenue_mean_7d"),
        )
        .filter(f"fecha < DATE '{period.end}'")
    )
    return with_moving_average.select(
        "fecha",
        "trips",
        cents_to_dollars("billed").alias("revenue"),
        "revenue_mean_7d",
        cents_to_dollars(
            "sum(billed) OVER (PARTITION BY year(fecha) ORDER BY fecha)"
        ).alias("revenue_ytd"),
    )


def zone_year_over_year(trips: DataFrame, year: int) -> DataFrame:
    """Compare trips and revenue in ``year`` with the prior year, by pickup location and month."""
    years = (year - 1, year)
    prior_column, current_column = (f"trips_{yr}" for yr in years)
    trip_counts = (expr(f"count_if(anio = {yr}) AS trips_{yr}") for yr in years)
    revenue_sums = (
        cents_to_dollars(f"sum(if(anio = {yr}, billed, 0))").alias(f"revenue_{yr}")
        for yr in years
    )
    return (
        trips.withColumns(date_parts("fecha") | {"billed": cents("total_amount")})
        .filter(f"anio IN {years}")
        .groupBy("pickup_location_id", "mes")
        .agg(*trip_counts, *revenue_sums)
        .selectExpr(
            "*",
            f"try_divide({current_column} - {prior_column}, {prior_column}) AS trip_growth",
        )
    )


def payment_mix_and_tips(trips: DataFrame) -> DataFrame:
    """Compute trip share and tip-to-fare ratio by month and payment type."""
    payment_totals = (
        trips.withColumns({"tip": cents("tip_amount"), "fare": cents("fare_amount")})
        .groupBy("month", "payment_id")
        .agg(
            expr("count(*) AS trips"),
            expr("count_if(tip > 0) AS tipped_trips"),
            expr("sum(tip) AS tip"),
            expr("sum(fare) AS fare"),
        )
    )
    return payment_totals.select(
        month_label("month").alias("periodo"),
        "payment_id",
        "trips",
        expr("trips / sum(trips) OVER (PARTITION BY month) AS share"),
        "tipped_trips",
        cents_to_dollars("tip").alias("tips"),
        expr("try_divide(tip, fare) AS tip_rate"),
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips, revenue and mean duration for each origin-destination borough pair.

    Trips are pre-aggregated by route before joining the zone lookup.
    """
    flows = trips.groupBy(*ROUTE_COLUMNS).agg(
        expr("count(*) AS trips"),
        sum_of_amounts("total_amount").alias("revenue"),
        expr("sum(minutes) AS minutes"),
    )
    borough_columns = ["pickup_borough", "dropoff_borough"]
    for location_column, borough_column in zip(
        ROUTE_COLUMNS, borough_columns, strict=True
    ):
        borough_lookup = zones.select("locationid", "borough").toDF(
            location_column, borough_column
        )
        flows = flows.join(borough_lookup, location_column, "left")
    return (
        flows.fillna(UNKNOWN_BOROUGH, borough_columns)
        .groupBy(borough_columns)
        .agg(
            expr("sum(trips) AS trips"),
            expr("cast(sum(revenue) AS decimal(20,2)) AS revenue"),
            expr("sum(minutes) / sum(trips) AS mean_minutes"),
        )
        .selectExpr(
            "*", "trips / sum(trips) OVER (PARTITION BY pickup_borough) AS origin_share"
        )
    )
