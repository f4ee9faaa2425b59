"""Tests for language identification on synthetic languages."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from meterlink.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_language,
)
from tests.llm.corpora import prose
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df

LABELLED_SCHEMA = "text string, lang string"


def junk(seed, words):
    """Generate synthetic text from random six-letter words."""
    rng = Random(seed)
    return " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on one language with two scripts and another with 10% label noise."""
    rows = [
        (prose(n, 60, script), "wide")
        for n in range(40)
        for script in ("north", "east")
    ]
    rows += [
        (prose(100 + n, 60, "south" if n % 10 else "north"), "south") for n in range(60)
    ]
    rows += [(None, "x"), ("42", "y"), ("ka", None)]
    return fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, model):
    cases = [
        (prose(500, 60, "north"), "wide", False),
        (prose(501, 5, "east"), "wide", False),
        (prose(502, 40_000, "south").upper(), "south", False),
        (prose(503, 30, "south") + prose(504, 3_000, "east"), "wide", False),
        (None, "und", True),
        ("", "und", True),
        ("12 + 34 😀", "und", True),
    ]
    result_df = identify_language(make_df(spark, "text string", cases), model)
    assert_rows(result_df.select("text", "lang_pred", "rejected"), cases)

    unknown_df = make_df(spark, "text string", [("θψω ζξφ πδγ " * 40,), ("日本語",)])
    checks_df = identify_language(unknown_df, model).selectExpr(
        "rejected", "lang_pred = 'und'"
    )
    assert collect_rows(checks_df) == [(True, False)] * 2


@pytest.mark.parametrize(
    ("write", "words", "copies", "ordinary"),
    [
        (prose, 500_000, 1, 60),
        (junk, 9_000, 1, 60),
        (prose, 9_000, 30, 60),
        (prose, 90_000, 1, 8),
    ],
)
def test_long_training_text_does_not_affect_other_rejections(
    spark, write, words, copies, ordinary
):
    rows = [(prose(n, 60), "north") for n in range(ordinary)]
    cases = [(text, False) for text, _ in rows] + [
        (junk(n, 60), True) for n in range(20)
    ]
    for training_rows in (rows, rows + [(write(700, words), "north")] * copies):
        fitted_model = fit_language_model(
            make_df(spark, LABELLED_SCHEMA, training_rows)
        )
        result_df = identify_language(
            make_df(spark, "text string", cases), fitted_model
        )
        assert_rows(result_df.select("text", "rejected"), cases)


def test_length_bucket_with_enough_samples_uses_own_quartile(spark):
    rows = [(prose(n, 70), "north") for n in range(90)]
    docs_df = make_df(
        spark, LABELLED_SCHEMA, rows + [(junk(n, 120), "north") for n in range(25)]
    )
    fitted_model = fit_language_model(docs_df, centroids_per_language=1)
    scores = (
        identify_language(docs_df, fitted_model).select("n_letters", "score").collect()
    )
    for bucket in (8, 9):
        quartile = np.quantile(
            [score for n_letters, score in scores if n_letters >> bucket == 1], 0.25
        )
        assert fitted_model.least_scores[0, bucket] == pytest.approx(
            quartile / 2, abs=0.001
        )


def test_score_is_independent_of_adjacent_rows(spark, model):
    text = prose(600, 20)
    docs_df = make_df(
        spark, "text string", [(text,), ("",), ("да",), (text,), (text,)]
    ).coalesce(1)
    scores_df = (
        identify_language(docs_df, model).filter("n_letters > 2").select("score")
    )
    assert scores_df.distinct().count() == 1


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(prose(n, 60, "north"), "north") for n in range(200)] + [
        (prose(1, 60, "east"), "east")
    ]
    docs_df = make_df(spark, LABELLED_SCHEMA, rows * 2)
    first_model, second_model = (
        fit_language_model(
            partitioned_df, centroids_per_language=10, sample_per_language=3
        )
        for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(5))
    )
    assert list(first_model.languages) == ["east", "north", "north", "north"]
    assert (first_model.centroids == second_model.centroids).all()


def test_ties_are_broken_by_language_name(spark):
    docs_df = make_df(spark, LABELLED_SCHEMA, [(prose(1), "b"), (prose(1), "a")])
    result_df = identify_language(docs_df, fit_language_model(docs_df))
    assert_rows(result_df.select("lang_pred"), [("a",), ("a",)])


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs_df = make_df(spark, LABELLED_SCHEMA, [("ka ki", None), ("123", None)])
    result_df = identify_language(docs_df, fit_language_model(docs_df))
    assert_rows(
        result_df.drop("lang"),
        [("ka ki", "und", 0, 4, False), ("123", "und", 0, 0, True)],
    )


def test_fit_raises_on_too_many_languages(spark):
    docs_df = spark.range(MAX_LANGUAGES + 1).selectExpr("'ka' AS text", "id AS lang")
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(docs_df)
