"""Linear models fitted with Spark ML and returned as column expressions that are never null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the coefficients finite with few rows or collinear features.
REG_PARAM = 1e-3


def _fit_linear_score(
    estimator: Estimator, train_df: DataFrame, label: str, features: Sequence[str]
) -> tuple[Column | None, int, float]:
    """Fit ``estimator`` and return the linear score, the row count and the sum of the labels.

    The score is None if the labels do not vary. Null and non-finite feature values are imputed
    with the training mean.
    """
    finite = [
        f"CASE WHEN abs({name}) < double('inf') THEN double({name}) END"
        for name in features
    ]
    row_count, label_sum, label_varies, *means = train_df.selectExpr(
        "count(*)",
        f"coalesce(sum(double({label})), 0)",
        f"min({label}) < max({label})",
        *(f"coalesce(avg({expr}), 0)" for expr in finite),
    ).first()
    if not label_varies:
        return None, row_count, label_sum

    imputed = [
        f"coalesce({expr}, {mean!r}D)" for expr, mean in zip(finite, means, strict=True)
    ]
    examples = train_df.selectExpr(f"double({label})", *imputed).toDF(
        "label", *features
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(examples))
    weights = model.coefficients.toArray().tolist()
    terms = [
        f"{weight!r}D * {expr}" for weight, expr in zip(weights, imputed, strict=True)
    ]
    return F.expr(" + ".join([f"{model.intercept!r}D", *terms])), row_count, label_sum


def fit_probability(train_df: DataFrame, label: str, features: Sequence[str]) -> Column:
    """Fit a logistic regression and return the predicted probability of a boolean ``label``.

    Falls back to the Laplace-smoothed positive rate if the labels do not vary.
    """
    estimator = LogisticRegression(regParam=REG_PARAM)
    score, row_count, positives = _fit_linear_score(
        estimator, train_df, label, features
    )
    return (
        F.lit((positives + 1) / (row_count + 2))
        if score is None
        else 1 / (1 + F.exp(-score))
    )


def fit_expectation(train_df: DataFrame, label: str, features: Sequence[str]) -> Column:
    """Fit a linear regression and return the predicted value of a numeric ``label``.

    Falls back to the label mean if the labels do not vary, or to zero if there are no rows.
    """
    estimator = LinearRegression(regParam=REG_PARAM, solver="normal")
    score, row_count, label_sum = _fit_linear_score(
        estimator, train_df, label, features
    )
    return F.lit(label_sum / max(row_count, 1)) if score is None else score
