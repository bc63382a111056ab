"""Evaluate models on held-out rows against a constant baseline computed from the training set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    percentile_approx,
    try_divide,
    when,
)


def probability_score(scored: DataFrame, probability: str, outcome: str) -> DataFrame:
    """Return one row with the held-out MSE of the model and of a baseline that predicts the training base rate."""
    held_out = col("held_out")
    actual = col(outcome).cast("double")
    training_rate = avg(when(~held_out, actual))
    held_out_rate = avg(when(held_out, actual))
    baseline = (
        held_out_rate * (1 - training_rate) ** 2
        + (1 - held_out_rate) * training_rate**2
    )
    return _evaluate_metric(
        scored,
        "mean_squared_error",
        when(held_out, (col(probability) - actual) ** 2),
        baseline,
    )


def estimate_score(scored: DataFrame, estimate: str, figure: str) -> DataFrame:
    """Return one row with the held-out MAE of the model and of a baseline that predicts the training median."""
    median = (
        scored.filter("role = 'train'").agg(percentile_approx(figure, 0.5)).first()[0]
    )

    def abs_error(prediction: Column) -> Column:
        return when(col("role") == "held_out", F.abs(prediction - col(figure)))

    return _evaluate_metric(
        scored,
        "mean_absolute_error",
        abs_error(col(estimate)),
        avg(abs_error(lit(median))),
    )


def _evaluate_metric(
    scored: DataFrame, metric: str, error: Column, baseline: Column
) -> DataFrame:
    return scored.agg(
        lit(metric).alias("metric"),
        count(error).alias("held_out_rows"),
        avg(error).alias("model_error"),
        baseline.alias("baseline_error"),
    ).withColumn("error_ratio", try_divide("model_error", "baseline_error"))
