"""Logistic regression for large tables with low-cardinality features."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, expr, lit

from rinkledger.storage.workspace import materialize_measured

# Seasons from this one onward are scored but excluded from training, to measure out-of-sample performance.
FIRST_HELD_OUT_SEASON = 2022


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model that scores with a column expression, avoiding per-row vector assembly."""

    features: Mapping[str, Column]
    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        terms = (
            _to_double(self.features[name]) * weight
            for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_logistic(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LogisticModel:
    """Fit a logistic regression on the boolean `label`. Features are numeric or boolean, with nulls treated as 0.

    The input is scanned once and aggregated into counts per distinct feature combination, which MLlib iterates
    over. This is equivalent to fitting on the raw rows, so low-cardinality features make training cheap.
    """
    counts = df.groupBy(
        *(_to_double(column).alias(name) for name, column in features.items())
    ).agg(count("*").alias("trials"), count_if(label).alias("successes"))
    counts, metrics = materialize_measured(
        counts,
        trials=coalesce(F.sum("trials"), lit(0)),
        successes=coalesce(F.sum("successes"), lit(0)),
        **{
            f"varies_{name}": expr(f"min(`{name}`) < max(`{name}`)")
            for name in features
        },
    )
    varying_features = [name for name in features if metrics[f"varies_{name}"]]
    successes = metrics["successes"]
    failures = metrics["trials"] - metrics["successes"]
    if not (varying_features and successes and failures):
        return LogisticModel(features, math.log((successes + 1) / (failures + 1)), {})

    train_df = VectorAssembler(
        inputCols=varying_features, outputCol="features"
    ).transform(counts)
    # The L2 penalty is a standard normal prior on each weight: it stabilizes rare features and weakens with more data.
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="trials", tol=1e-3
    )
    estimator.setRegParam(metrics["trials"] / (successes * failures))
    model = estimator.fit(
        train_df.withColumn("label", col("successes") / col("trials"))
    )
    return LogisticModel(
        features,
        model.intercept,
        dict(zip(varying_features, model.coefficients.tolist())),
    )


def _to_double(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))
