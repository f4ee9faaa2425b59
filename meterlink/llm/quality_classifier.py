"""Semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998).

One logistic regression model uses content features and another uses page metadata. Each iteration,
both score all unlabelled documents, and each model's most confident predictions become pseudo-labels
for the other. Finally, each view is calibrated on held-out labels and the two are ensembled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from meterlink.llm.quality_views import VIEWS, to_feature_matrix, with_feature_views
from meterlink.llm.tasks import with_python_columns
from meterlink.runtime import materialize

_CALIBRATION_FOLDS = 4
_NEWTON_ITERATIONS = 25
_VIEW_PENALTY = 10.0
_CALIBRATION_PENALTY = 0.01


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. These bound the training set size, as models are fitted on the driver.

    Attributes:
        max_labelled: Maximum labelled documents, sampled by hash. The rest are treated as unlabelled.
        iterations: Maximum pseudo-labelling rounds. Stops early if no confident predictions remain.
        per_class: Maximum pseudo-labels per class, view and iteration.
        confidence: Minimum predicted class probability for a pseudo-label.
    """

    max_labelled: int = 10_000
    iterations: int = 3
    per_class: int = 250
    confidence: float = 0.95


@dataclass(frozen=True)
class LinearModel:
    """Linear model for the log-odds of good quality. Returns the bias if ``weights`` is None."""

    weights: np.ndarray | None
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(features), self.bias)
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class QualityModel:
    """Per-view models, the content view's ensemble weight, and counts of pseudo-labels received."""

    views: Mapping[str, LinearModel]
    content_share: float = 0.5
    pseudo_labels: Mapping[str, int] | None = None


def classify_quality(
    docs: DataFrame,
    labels_df: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Train on ``labels_df``, with ``doc_id`` and ``quality`` (0 or 1), and score every document.

    Each output row has ``doc_id``, the calibrated probabilities ``content_score`` and
    ``metadata_score``, the ensemble ``score``, and ``kept`` (whether ``score >= threshold``).

    Null text is treated as empty, and texts are never truncated. Duplicate rows are preserved and
    get the same score. Rows with a null id are scored but unlabelled. Null labels are ignored;
    conflicting labels are resolved by majority vote, and ties are left unlabelled. Unless both
    classes are present, every document gets the smoothed positive rate (0.5 with no labels). Empty
    input gives empty output. Columns not used by :func:`with_feature_views` are ignored.
    """
    features_df = build_document_features(docs)
    scored_df = score_features(features_df, co_train(features_df, labels_df, config))
    return scored_df.drop("key", *VIEWS).withColumn("kept", col("score") >= threshold)


def build_document_features(docs: DataFrame) -> DataFrame:
    """Materialise ``doc_id`` and the feature views, with a hash ``key`` shared only by duplicates."""
    features_df = with_feature_views(docs).select("doc_id", *VIEWS)
    return materialize(
        features_df.withColumn("key", xxhash64("doc_id", *VIEWS)), "quality-features"
    )


def co_train(
    features_df: DataFrame, labels_df: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    """Fit a model on the output of :func:`build_document_features`."""
    labelled = _sample_labelled(features_df, labels_df, config.max_labelled)
    targets = labelled["label"].to_numpy()
    if len(set(targets)) < 2:
        prior = LinearModel(
            None, np.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
        )
        return QualityModel(dict.fromkeys(VIEWS, prior))

    pseudo_labels = dict.fromkeys(VIEWS, labelled[:0])
    for _ in range(config.iterations):
        models = {
            view: _fit_view(view, labelled, pseudo_labels[view]) for view in VIEWS
        }
        used_keys = pa.concat_tables([labelled, *pseudo_labels.values()]).select(
            ["key"]
        )
        new_labels = _select_pseudo_labels(
            features_df, QualityModel(models), used_keys, config
        )
        if not len(new_labels):
            break
        for view in VIEWS:
            other_view_labels = new_labels.filter(pc.field("teacher") != view).select(
                labelled.column_names
            )
            pseudo_labels[view] = pa.concat_tables(
                [pseudo_labels[view], other_view_labels.cast(labelled.schema)]
            )
    return _fit_calibrated_model(labelled, pseudo_labels)


def score_features(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``content_score``, ``metadata_score`` and ``score`` to rows that have both views."""

    def score_batch(*views: pa.Array) -> list[np.ndarray]:
        content_logits, metadata_logits = (
            model.views[name].log_odds(to_feature_matrix(view))
            for name, view in zip(VIEWS, views, strict=True)
        )
        ensemble_logits = (
            model.content_share * content_logits
            + (1 - model.content_share) * metadata_logits
        )
        return [
            _sigmoid(logits).round(9)
            for logits in (content_logits, metadata_logits, ensemble_logits)
        ]

    schema = "content_score double, metadata_score double, score double"
    return with_python_columns(
        features_df, score_batch, schema, [col(view) for view in VIEWS]
    )


def _sample_labelled(
    features_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> pa.Table:
    votes_df = labels_df.groupBy("doc_id").agg(
        avg((col("quality") > 0).cast("int")).alias("share")
    )
    majority_df = votes_df.filter("share <> 0.5").selectExpr(
        "doc_id", "CAST(share > 0.5 AS int) AS label"
    )
    candidates_df = (
        features_df.select("doc_id", "key").distinct().join(majority_df, "doc_id")
    )
    return _collect_features(
        candidates_df.drop("doc_id").orderBy("key").limit(max_rows), features_df
    )


def _select_pseudo_labels(
    features_df: DataFrame,
    model: QualityModel,
    used_keys: pa.Table,
    config: CoTrainingConfig,
) -> pa.Table:
    """Return each view's most confident predictions on unused documents, tagged by ``teacher`` view."""
    used_keys_df = broadcast(features_df.sparkSession.createDataFrame(used_keys))
    scored_df = score_features(
        features_df.join(used_keys_df, "key", "left_anti"), model
    )
    predictions = [
        struct(
            lit(view).alias("teacher"),
            (col(f"{view}_score") > 0.5).cast("int").alias("label"),
            (0.5 + F.abs(col(f"{view}_score") - 0.5)).alias("confidence"),
        )
        for view in VIEWS
    ]
    confidence_window = Window.partitionBy("teacher", "label").orderBy(
        desc("confidence"), "key"
    )
    selected_df = (
        scored_df.select("key", inline(array(*predictions)))
        .filter(col("confidence") >= config.confidence)
        .withColumn("rank", row_number().over(confidence_window))
        .filter(col("rank") <= config.per_class)
    )
    return _collect_features(selected_df.select("key", "label", "teacher"), features_df)


def _collect_features(selected_df: DataFrame, features_df: DataFrame) -> pa.Table:
    """Collect the feature views for a bounded set of keys to the driver."""
    joined_df = (
        features_df.select("key", *VIEWS).join(broadcast(selected_df), "key").distinct()
    )
    return joined_df.toArrow().sort_by("key")


def _fit_calibrated_model(
    labelled: pa.Table, pseudo_labels: Mapping[str, pa.Table]
) -> QualityModel:
    """Platt-scale each view on out-of-fold logits and pick the ensemble weight by log loss."""
    labels = labelled["label"].to_numpy()
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    # Platt's smoothed targets keep the slope finite when a view perfectly separates the classes.
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    folds = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS

    models, calibrated_logits = {}, []
    for view in VIEWS:
        features = to_feature_matrix(labelled[view].combine_chunks())
        oof_logits = np.zeros(len(labels))
        for fold in np.unique(folds):
            fold_model = _fit_view(
                view, labelled.filter(folds != fold), pseudo_labels[view]
            )
            oof_logits[folds == fold] = fold_model.log_odds(features[folds == fold])
        calibrator = _fit_logistic(oof_logits[:, None], targets, _CALIBRATION_PENALTY)
        slope = max(calibrator.weights[0], 0.0)
        full_model = _fit_view(view, labelled, pseudo_labels[view])
        models[view] = LinearModel(
            slope * full_model.weights, slope * full_model.bias + calibrator.bias
        )
        calibrated_logits.append(slope * oof_logits + calibrator.bias)

    def log_loss(weight: float) -> float:
        ensemble_logits = (
            weight * calibrated_logits[0] + (1 - weight) * calibrated_logits[1]
        )
        return np.mean(np.logaddexp(0, ensemble_logits) - targets * ensemble_logits)

    content_weight = float(min(np.linspace(0.1, 0.9, 9), key=log_loss))
    return QualityModel(
        models,
        content_weight,
        {view: len(rows) for view, rows in pseudo_labels.items()},
    )


def _fit_view(view: str, *tables: pa.Table) -> LinearModel:
    training_data = pa.concat_tables(tables)
    features = to_feature_matrix(training_data[view].combine_chunks())
    return _fit_logistic(features, training_data["label"].to_numpy(), _VIEW_PENALTY)


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> LinearModel:
    """Fit L2-regularised logistic regression on standardised features using Newton's method."""
    means = features.mean(axis=0)
    stds = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - means) / stds, np.ones(len(features))])
    l2_penalties = np.append(np.full(len(means), penalty), _CALIBRATION_PENALTY)
    coefficients = np.zeros(len(l2_penalties))
    for _ in range(_NEWTON_ITERATIONS):
        probabilities = _sigmoid(design @ coefficients)
        gradient = design.T @ (probabilities - targets) + l2_penalties * coefficients
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(l2_penalties), gradient
        )
        coefficients -= step
        if np.abs(step).max() < 1e-3:
            break
    weights = coefficients[:-1] / stds
    return LinearModel(weights, float(coefficients[-1] - weights @ means))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
