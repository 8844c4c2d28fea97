"""Passenger survival classifier, trained on the columns prepared by the CSV job."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from farehouse.operators.impute import compute_upper_medians
from farehouse.runtime import create_local_dataframe, materialize
from farehouse.schemas import DOUBLE, TEXT, schema

FEATURES = ("age", "fare", "parch", "pclass", "sibsp")

_MAX_PASSES = 200
_TOLERANCE = 1e-5


def passenger_survival_model(passengers_df: DataFrame) -> DataFrame:
    """Return the ``weight`` of each ``term`` in a logistic regression on median-imputed features.

    The weights are null unless both classes are present.
    """
    feature_exprs = (f"double({name}) AS {name}" for name in FEATURES)
    features_df = materialize(passengers_df.selectExpr(*feature_exprs, "survived"))
    medians = compute_upper_medians(features_df, FEATURES)
    # An all-null feature is constant regardless of the fill value, so it gets zero weight.
    imputed_df = features_df.fillna({name: medians.get(name, 0) for name in FEATURES})
    weights = fit_ridge_logistic(
        imputed_df.filter("survived IN (0, 1)"), FEATURES, "survived"
    )
    terms = [*FEATURES, "intercept"]
    rows = zip(terms, weights or [None] * len(terms), strict=True)
    return create_local_dataframe(
        passengers_df.sparkSession, rows, schema(term=TEXT, weight=DOUBLE)
    )


def fit_ridge_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> list[float] | None:
    """Return weights (intercept last) that minimise log loss plus half the squared feature weights.

    Newton's method converges in a few iterations regardless of feature scale, whereas MLlib's
    first-order solver needs dozens for the same precision. Each iteration is one aggregation that
    collects only the loss, gradient and Hessian. Returns None unless both classes are present.
    """
    positive_rate, *means = df.agg(avg(label_col), *map(avg, feature_cols)).first()
    if positive_rate in (None, 0, 1):
        return None
    # Centring the features only shifts the intercept and keeps the Hessian well conditioned.
    centred_exprs = (
        f"{name} - {mean!r}d" for name, mean in zip(feature_cols, means, strict=True)
    )
    terms = [f"x{i}" for i in range(len(feature_cols) + 1)]
    train_df = df.selectExpr(*centred_exprs, "1d", label_col).toDF(*terms, "y")

    weights = np.append(
        np.zeros(len(feature_cols)), np.log(positive_rate / (1 - positive_rate))
    )
    step, best_loss = np.zeros_like(weights), np.inf
    for _ in range(_MAX_PASSES):
        loss, gradient, hessian = _objective(train_df, terms, weights + step)
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights, best_loss = weights + step, loss
        step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _TOLERANCE and -gradient @ step < _TOLERANCE:
            *coefficients, intercept = (weights + step).tolist()
            return [*coefficients, intercept - float(np.dot(coefficients, means))]
    raise ArithmeticError("the logistic regression did not converge")


def _objective(
    train_df: DataFrame, terms: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    term_pairs = [(a, b) for i, a in enumerate(terms) for b in terms[i:]]
    margin_sql = " + ".join(
        f"{x} * {w!r}d" for x, w in zip(terms, weights.tolist(), strict=True)
    )
    sums = (
        train_df.selectExpr("*", f"{margin_sql} AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS p")
        .selectExpr(
            "sum(greatest(margin, 0) + log1p(exp(-abs(margin))) - y * margin)",
            *(f"sum((p - y) * {x})" for x in terms),
            *(f"sum(p * (1 - p) * {a} * {b})" for a, b in term_pairs),
        )
        .first()
    )
    penalty_mask = np.append(np.ones(len(terms) - 1), 0)
    hessian_upper = np.zeros((len(terms), len(terms)))
    hessian_upper[np.triu_indices(len(terms))] = sums[1 + len(terms) :]
    return (
        sums[0] + penalty_mask @ weights**2 / 2,
        np.array(sums[1 : 1 + len(terms)]) + penalty_mask * weights,
        hessian_upper + np.triu(hessian_upper, 1).T + np.diag(penalty_mask),
    )
