"""Tests for co-training from few labels on synthetic high- and low-quality documents."""

import pytest

from meterlink.llm.quality_classifier import (
    CoTrainingConfig,
    classify_quality,
    co_train,
    build_document_features,
    score_features,
)
from tests.llm.corpora import DOCS_SCHEMA, prose
from tests.support.compare import assert_rows
from tests.support.frames import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def page(doc_id):
    text = prose(doc_id, 40 + doc_id % 90)
    return text if doc_id % 2 else text.upper().replace(" ", "!! ").replace("\n", " | ")


def test_co_training_adds_pseudo_labels_and_scores_unlabelled_documents(spark):
    features_df = build_document_features(
        make_df(spark, DOCS_SCHEMA, [(n, page(n)) for n in range(400)])
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(200)])
    model = co_train(
        features_df,
        labels_df,
        CoTrainingConfig(40, iterations=2, per_class=20, confidence=0.7),
    )
    assert model.pseudo_labels == {"content": 80, "metadata": 80}

    predictions = score_features(features_df.filter("doc_id >= 200"), model).collect()
    for column in ("content_score", "metadata_score", "score"):
        assert sum(
            (row[column] - row.doc_id % 2) ** 2 for row in predictions
        ) < 0.02 * len(predictions)


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(1, 0), (1, 1), (2, None), (None, 0), (99, 0)], 0.5),
        ([(1, 1), (1, 1), (1, 0), (2, 1)], 0.75),
    ],
)
def test_falls_back_to_smoothed_prior_when_class_is_missing(spark, labels, score):
    rows = [(1, page(1)), (1, page(1)), (2, None), (None, "")]
    scored_df = classify_quality(
        make_df(spark, DOCS_SCHEMA, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert_rows(
        scored_df.select("doc_id", "score", "kept"),
        [(row[0], score, True) for row in rows],
    )


def test_trains_with_one_label_per_class(spark):
    docs_df = make_df(spark, DOCS_SCHEMA, [(n, page(n)) for n in range(6)])
    scored_df = classify_quality(
        docs_df, make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)])
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == 6
