"""Estimate a title's EU sales from its attributes and its sales in other regions.

Sales span orders of magnitude and effects are multiplicative, so the model is linear in log space.
It therefore predicts a median, which minimizes absolute error. Global sales are excluded to avoid
target leakage, since they include EU sales.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, floor, lit, log, when

from rinkledger.functions.numbers import clamp, finite_or_null

FIRST_HELD_OUT_YEAR = 2010
_REGION_COLUMNS = ("NA_Sales", "JP_Sales", "Other_Sales")
_CATEGORICAL_COLUMNS = ("Publisher", "Platform", "Genre", "decade")
# Feature hashing keeps the model size fixed regardless of publisher cardinality.
_N_HASHED_FEATURES = 512
# In millions of copies: the reporting precision of the sales data, and an upper bound no title reaches.
_LOG_OFFSET = 0.01
_MAX_SALES = 1e6


def estimate_eu_sales(
    sales: DataFrame, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Return every record with an `eu_estimate` and its `role`: train, held_out, or missing (no EU sales value)."""
    role = (
        when(finite_or_null("EU_Sales").isNull(), "missing")
        .when(col("Year") >= first_held_out_year, "held_out")
        .otherwise("train")
    )
    records = sales.withColumns(
        {
            "role": role,
            "label": _log_sales("EU_Sales"),
            "decade": floor(col("Year") / 10).cast("string"),
        }
    )
    estimate = clamp(exp("prediction") - _LOG_OFFSET, 0, _MAX_SALES).alias(
        "eu_estimate"
    )
    return _with_prediction(records).select(
        "Name", "Platform", "Publisher", "Year", "EU_Sales", "role", estimate
    )


def _with_prediction(records: DataFrame) -> DataFrame:
    is_training = col("role") == "train"
    n_train, min_label, max_label = (
        records.filter(is_training)
        .agg(count("*"), F.min("label"), F.max("label"))
        .first()
    )
    if min_label == max_label:
        # Fitting needs two distinct labels. Predict the constant label, or zero sales if there is no training data.
        return records.withColumn(
            "prediction", lit(min_label if n_train else float("-inf"))
        )

    records, term_columns = _with_regional_terms(records)
    stages = [
        FeatureHasher(
            inputCols=list(_CATEGORICAL_COLUMNS),
            outputCol="attributes",
            numFeatures=_N_HASHED_FEATURES,
        ),
        VectorAssembler(inputCols=[*term_columns, "attributes"], outputCol="features"),
        # The normal equation solver needs one pass. Regularization has about the weight of three records.
        LinearRegression(solver="normal", regParam=3 / n_train, standardization=False),
    ]
    # Each task returns a matrix of about 1 MB, so scale the partition count with cores rather than input files.
    train_df = records.filter(is_training).coalesce(
        2 * records.sparkSession.sparkContext.defaultParallelism
    )
    return Pipeline(stages=stages).fit(train_df).transform(records)


def _with_regional_terms(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add intercept and slope terms for each combination of non-null regions, avoiding imputation."""
    log_sales = {f"log_{region}": _log_sales(region) for region in _REGION_COLUMNS}
    mask_sql = " + ".join(
        f"if({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(log_sales)
    )
    terms = {}
    for mask in range(1, 1 << len(log_sales)):
        for value in [
            "1D",
            *(name for bit, name in enumerate(log_sales) if mask >> bit & 1),
        ]:
            terms[f"known_{mask}_{value}"] = expr(f"if(known = {mask}, {value}, 0)")
    return records.withColumns(log_sales).withColumn(
        "known", expr(mask_sql)
    ).withColumns(terms), list(terms)


def _log_sales(name: str) -> Column:
    return log(clamp(finite_or_null(name), 0, _MAX_SALES) + _LOG_OFFSET)
