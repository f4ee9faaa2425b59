"""Shared training utilities: a deterministic holdout split and logistic regression scored in SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2


def is_held_out(column: str) -> Column:
    """Return true for the 25% holdout set: ids whose SHA-256 starts with 0 to 3."""
    return sha2(column, 256) < "4"


def fit_probability_model(
    training_df: DataFrame, features: Sequence[str], label: str, smoothing: float
) -> Column | None:
    """Fit a logistic regression on a boolean label and return its probability as an expression.

    ``features`` are SQL expressions over the other columns of ``training_df``, which should have
    low cardinality: identical rows are aggregated into weights first, so the data is read once and
    the solver iterates on the counts. ``smoothing`` is the L2 penalty weight, measured in training
    rows. Returns None unless both classes are present.
    """
    features_sql = ", ".join(f"double({feature})" for feature in features)
    weighted_df = (
        training_df.groupBy(*training_df.columns)
        .count()
        .select(
            array_to_vector(expr(f"array({features_sql})")).alias("features"),
            col(label).cast("double").alias("label"),
            "count",
        )
        .cache()
    )
    try:
        total_count, positive_count = weighted_df.agg(
            F.sum("count"), expr("sum(count * label)")
        ).first()
        if not positive_count or positive_count == total_count:
            return None
        model = LogisticRegression(
            weightCol="count",
            regParam=smoothing / total_count,
            standardization=False,
            tol=1e-4,
        ).fit(weighted_df)
    finally:
        weighted_df.unpersist()
    weights = model.coefficients.toArray().tolist()
    terms = [
        f"{w!r}D * double({feature})"
        for w, feature in zip(weights, features, strict=True)
    ]
    return expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")
