"""Models for predicting trip duration and tip probability.

Both are L2-regularized linear models over categorical features. Feature hashing avoids collecting a
list of locations, and a category unseen in training has no effect barring a rare hash collision.
"""

from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from farehouse.operators.rules import DEFAULT_RULES
from farehouse.runtime import materialize

_HASH_SLOTS = 2**14
# Regularization shrinks a category's coefficient as if it had this many additional average trips.
_PRIOR_TRIPS = 10
_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 30,
    "tol": 1e-3,
}

_PACE_FEATURES = {
    "distance_band": "floor(4 * ln(trip_distance))",
    "hour_of_week": "hour(pickup_datetime) + if(dayofweek(pickup_datetime) IN (1, 7), 24, 0)",
    "origin": "pickup_location_id",
    "destination": "dropoff_location_id",
}
_TIP_FEATURES = {
    "distance_band": "floor(2 * ln(trip_distance))",
    "time_of_day": "hour(pickup_datetime) div 2",
    "vendor": "vendor_id",
    "rate": "coalesce(nanvl(ratecodeid, 0d), 0d)",
    "origin": "pickup_location_id",
    "destination": "dropoff_location_id",
}


def fit_duration_model(trips: DataFrame) -> LinearRegressionModel | None:
    """Regress log minutes per mile on pickup time, route and distance. Return None if no trips."""
    train_df = materialize(
        _add_categorical_features(trips, _PACE_FEATURES)
        .groupBy(*_PACE_FEATURES)
        .agg(
            F.expr("count(*) AS weight"),
            F.expr("avg(ln(minutes / trip_distance)) AS label"),
        )
    )
    total_count = train_df.agg(F.sum("weight")).first()[0]
    if total_count is None:
        return None
    regression = LinearRegression(
        regParam=_PRIOR_TRIPS / total_count, solver="l-bfgs", **_SOLVER_PARAMS
    )
    return regression.fit(_hash_features(train_df, _PACE_FEATURES))


def predict_duration(
    model: LinearRegressionModel | None,
    trips: DataFrame,
    bounds: tuple[float, float] = DEFAULT_RULES.minutes,
) -> DataFrame:
    """Add ``predicted_minutes``, clamped to the valid duration bounds, or null without a model."""
    if model is None:
        return trips.selectExpr("*", "double(NULL) AS predicted_minutes")
    predictions_df = model.transform(
        _hash_features(_add_categorical_features(trips, _PACE_FEATURES), _PACE_FEATURES)
    )
    minutes_sql = "greatest({}, least({}, trip_distance * exp(prediction)))".format(
        *bounds
    )
    return predictions_df.select(
        *trips.columns, F.expr(f"{minutes_sql} AS predicted_minutes")
    )


def filter_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card trips, the only ones with recorded tips, and add the ``tipped`` label."""
    return trips.filter("payment_id = 1").selectExpr(
        "*", "coalesce(nanvl(tip_amount, 0d), 0d) > 0 AS tipped"
    )


def fit_tip_model(card_trips_df: DataFrame) -> LogisticRegressionModel | float:
    """Fit a ``tipped`` classifier on the output of :func:`filter_card_trips`.

    Returns a smoothed constant probability unless both classes are present.
    """
    train_df = materialize(
        _add_categorical_features(card_trips_df, _TIP_FEATURES)
        .groupBy(*_TIP_FEATURES, F.expr("int(tipped) AS label"))
        .agg(F.expr("count(*) AS weight"))
    )
    total_count, tipped_count = (
        train_df.selectExpr("sum(weight)", "sum(weight * label)").fillna(0).first()
    )
    if tipped_count in (0, total_count):
        return (tipped_count + 1) / (total_count + 2)
    # Under log loss, an average trip's effective weight is the label variance.
    reg_param = (
        _PRIOR_TRIPS * tipped_count * (total_count - tipped_count) / total_count**3
    )
    return LogisticRegression(regParam=reg_param, **_SOLVER_PARAMS).fit(
        _hash_features(train_df, _TIP_FEATURES)
    )


def predict_tip(model: LogisticRegressionModel | float, trips: DataFrame) -> DataFrame:
    """Add ``tip_probability``. The tip and total amounts are not used, avoiding target leakage."""
    if isinstance(model, float):
        return trips.withColumn("tip_probability", lit(model))
    predictions_df = model.transform(
        _hash_features(_add_categorical_features(trips, _TIP_FEATURES), _TIP_FEATURES)
    )
    return predictions_df.select(
        *trips.columns, vector_to_array("probability")[1].alias("tip_probability")
    )


def _add_categorical_features(
    trips: DataFrame, feature_exprs: Mapping[str, str]
) -> DataFrame:
    return trips.withColumns(
        {name: F.expr(expr) for name, expr in feature_exprs.items()}
    )


def _hash_features(df: DataFrame, categorical_cols: Iterable[str]) -> DataFrame:
    input_cols = list(categorical_cols)
    hasher = FeatureHasher(
        numFeatures=_HASH_SLOTS,
        inputCols=input_cols,
        categoricalCols=input_cols,
        outputCol="features",
    )
    return hasher.transform(df)
