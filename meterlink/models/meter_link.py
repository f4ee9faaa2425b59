"""Link invalid customer codes to registry meters using a model trained on manual corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from meterlink.functions.meters import classify_code_format, normal_code
from meterlink.functions.text import is_not_blank
from meterlink.models.training import fit_probability_model, is_held_out
from meterlink.operators.addresses import ADDRESS_FIELDS, check_addresses
from meterlink.operators.joins import skew_aware_join
from meterlink.operators.matching import get_normalized_meters, filter_unmatched_codes
from meterlink.operators.similarity import SERIAL_SEGMENTS, edit_distance_join
from meterlink.runtime import materialize

_FEATURES = (
    "distance >= 1",
    "distance >= 2",
    "distance > least_distance",
    "is_taken",
    "is_standard",
    "postcode_agreement",
    "town_agreement",
)
# Heuristic candidate score, used until the corrections provide both positive and negative examples.
_FALLBACK_SCORE_SQL = (
    "0.9D - 0.1D * distance + 0.04D * (postcode_agreement + town_agreement)"
)


def link_codes(
    customers: DataFrame, connections: DataFrame, units: DataFrame
) -> DataFrame:
    """Predict the meter (or null) for each unmatched code, with a confidence from 0 to 1.

    Candidates are all meters within edit distance 2 of the code, ignoring case and separators.
    A model trained on ``reviewed_melo`` scores them by edit distance, code format, address
    agreement and whether the meter is already assigned to another customer. Held-out codes are
    excluded from training.
    """
    codes = (
        customers.filter(is_not_blank("meteringcode"))
        .groupBy("meteringcode")
        .agg(F.min("reviewed_melo").alias("label"))
        .withColumn("held_out", is_held_out("meteringcode"))
        .withColumn("label", expr("if(held_out, NULL, label)"))
    )
    codes = materialize(filter_unmatched_codes(codes, connections), "codes")
    pairs = materialize(_generate_candidates(codes, connections), "candidates")
    pairs = materialize(
        _build_pair_features(pairs, customers, connections, units), "candidates"
    )

    train_df = pairs.filter("label IS NOT NULL").withColumn(
        "label", expr("melo = label")
    )
    train_df = train_df.drop("meteringcode", "melo")
    score = fit_probability_model(train_df, _FEATURES, "label", smoothing=0.3)
    score = expr(_FALLBACK_SCORE_SQL) if score is None else score
    best_matches = pairs.groupBy("meteringcode").agg(
        F.max(struct(score.alias("score"), -col("distance"), "melo")).alias("best")
    )
    return codes.join(best_matches, "meteringcode", "left").selectExpr(
        "meteringcode",
        "held_out",
        "if(best.score >= 0.5, best.melo, NULL) AS predicted_melo",
        "coalesce(greatest(best.score, 1 - best.score), 1) AS confidence",
    )


def _generate_candidates(codes: DataFrame, connections: DataFrame) -> DataFrame:
    probes = codes.withColumn("probe", normal_code("meteringcode")).filter(
        "probe <> ''"
    )
    targets = get_normalized_meters(connections).toDF("melo", "target")
    fuzzy_matches = edit_distance_join(
        probes.select("probe").distinct(),
        targets.select("target").distinct(),
        segments=SERIAL_SEGMENTS,
    )
    pairs = skew_aware_join(
        skew_aware_join(fuzzy_matches, probes, "probe", "inner"),
        targets,
        "target",
        "inner",
    )
    return pairs.select("meteringcode", "label", "melo", "distance")


def _build_pair_features(
    pairs: DataFrame, customers: DataFrame, connections: DataFrame, units: DataFrame
) -> DataFrame:
    """Return one row of model features per code and candidate meter."""
    addresses = customers.select("meteringcode", "abn_plz", "abn_ort").distinct()
    pair_addresses = materialize(
        skew_aware_join(addresses, pairs, "meteringcode", "inner"), "claims"
    )
    agreement_sql = (
        "max(decode({0}_check, 'agrees', 1, 'differs', -1, 0)) AS {0}_agreement"
    )
    features = (
        check_addresses(pair_addresses, connections, units)
        .groupBy("meteringcode", "label", "melo")
        .agg(
            F.min("distance").alias("distance"),
            *[expr(agreement_sql.format(f)) for f in ADDRESS_FIELDS],
        )
    )
    min_distances = pairs.groupBy("meteringcode").agg(
        F.min("distance").alias("least_distance")
    )
    assigned_meters = customers.selectExpr(
        "meteringcode AS melo", "true AS is_taken"
    ).distinct()
    features = skew_aware_join(
        skew_aware_join(features, min_distances, "meteringcode"),
        assigned_meters,
        "melo",
    )
    is_standard = classify_code_format("melo") == "standard"
    return features.fillna(False, "is_taken").withColumn("is_standard", is_standard)
