"""Estimate the probability that a solar location has storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, left, lit

from meterlink.functions.text import is_not_blank
from meterlink.functions.values import parse_postcode
from meterlink.models.training import fit_probability_model, is_held_out
from meterlink.runtime import materialize

# Bin thresholds for each feature. Regularisation keeps the effects of adjacent bins close, so the
# model learns a smooth curve per feature without assuming its shape.
_FEATURE_THRESHOLDS = {
    "year": range(2006, 2032, 2),
    "log2_kw": range(0, 9),
    "region": range(1, 10, 2),
    "solar_units": range(2, 4),
}


def score_storage_propensity(
    solar_units: DataFrame, storage_locations: DataFrame
) -> DataFrame:
    """Score each solar location from its units' age, capacity, count and postcode region.

    ``storage_locations`` contains the ``sel`` of each storage unit and is used only for the label.
    Self-reported storage on the solar units is not a feature, so a high-scoring location without
    storage is a lead.
    """
    location_features = (
        solar_units.filter(is_not_blank("sel"))
        .groupBy("sel")
        .agg(
            expr("max(year(commissioned_on)) AS year"),
            expr("floor(avg(log2(kw))) AS log2_kw"),
            F.min(left(parse_postcode("postleitzahl"), lit(1)).cast("int")).alias(
                "region"
            ),
            count("*").alias("solar_units"),
        )
    )
    storage_labels = storage_locations.select(
        "sel", lit(True).alias("has_storage")
    ).distinct()
    locations = location_features.join(storage_labels, "sel", "left").select(
        "sel",
        isnotnull("has_storage").alias("has_storage"),
        is_held_out("sel").alias("held_out"),
        *[
            expr(_bin_index_sql(feature, thresholds)).alias(feature)
            for feature, thresholds in _FEATURE_THRESHOLDS.items()
        ],
    )
    locations = materialize(locations, "locations")

    feature_exprs = [f"{feature} IS NULL" for feature in _FEATURE_THRESHOLDS] + [
        f"({feature} > {bin_index}) IS TRUE"
        for feature, thresholds in _FEATURE_THRESHOLDS.items()
        for bin_index in range(len(thresholds))
    ]
    train_df = locations.filter("NOT held_out").select(
        "has_storage", *_FEATURE_THRESHOLDS
    )
    score = fit_probability_model(train_df, feature_exprs, "has_storage", smoothing=5)
    return locations.select(
        "sel",
        "has_storage",
        "held_out",
        (lit(0.5) if score is None else score).alias("score"),
    )


def _bin_index_sql(feature: str, thresholds: range) -> str:
    """Build a SQL expression that counts the thresholds a feature meets or exceeds."""
    return " + ".join(f"int({feature} >= {threshold})" for threshold in thresholds)
