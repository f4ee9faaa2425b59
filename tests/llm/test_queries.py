"""Tests for corpus queries on typical, edge-case and empty tables.

Results are compared with brute-force references or held-out labels.
"""

import zlib

import pytest
import regex

from meterlink.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import read_stored_rows
from tests.support.compare import assert_rows

EXACT_QUERY_SCHEMAS = {
    "rule_verdicts": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean",
    "stored_tokens": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "simhash_groups": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "repeated_bytes": "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    "personal_data": "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string",
    "bpe_round_trip": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "repeated_words": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
}


def read_documents(corpus_dir):
    return read_stored_rows(corpus_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("name", EXACT_QUERY_SCHEMAS)
def test_exact_queries_match_brute_force(spark, corpus, name):
    result_df = getattr(queries, name)(spark, corpus).drop("kept", "spans")
    assert result_df.schema.simpleString() == f"struct<{EXACT_QUERY_SCHEMAS[name]}>"
    assert_rows(result_df, getattr(brute_force, name)(read_documents(corpus)))


def test_benchmark_overlap_matches_brute_force(spark, corpus):
    benchmark = read_stored_rows(corpus, "benchmark", "item_id", "text")
    expected = brute_force.benchmark_overlap(read_documents(corpus), benchmark)
    assert_rows(queries.benchmark_overlap(spark, corpus), expected)


def test_predicts_language_for_every_text_with_letters(spark, corpus):
    result_df = queries.language_predictions(spark, corpus)
    expected = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2,
            not regex.search(r"\p{L}", text or ""),
            True,
        )
        for doc_id, text in read_documents(corpus)
    ]
    checks_df = result_df.selectExpr(
        "doc_id", "held_out", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
    )
    assert_rows(checks_df, expected)


def test_language_accuracy_on_held_out_documents(spark, typical):
    language_labels = dict(read_stored_rows(typical, "documents", "doc_id", "lang"))
    quality_labels = dict(read_stored_rows(typical, "labels", "doc_id", "quality"))
    rows = queries.language_predictions(spark, typical).filter("held_out").collect()
    assert sum(
        row.lang_pred == language_labels[row.doc_id] for row in rows
    ) >= 0.97 * len(rows)
    assert not [
        row for row in rows if row.rejected and quality_labels.get(row.doc_id) == 1
    ]


def test_every_document_gets_a_quality_score(spark, corpus):
    scores_df = queries.quality_scores(spark, corpus)
    checks_df = scores_df.selectExpr(
        "doc_id", "score BETWEEN 0 AND 1", "kept = (score >= 0.5)"
    )
    assert_rows(
        checks_df, [(doc_id, True, True) for doc_id, _ in read_documents(corpus)]
    )


@pytest.mark.parametrize(
    ("query", "rows", "accuracy"),
    [
        (queries.quality_scores, "held_out", 0.97),
        (queries.rule_verdicts, "n_words >= 50", 0.97),
    ],
)
def test_quality_predictions_match_held_out_labels(spark, large, query, rows, accuracy):
    quality_labels = dict(read_stored_rows(large, "labels", "doc_id", "quality"))
    predictions = [
        row
        for row in query(spark, large).filter(rows).collect()
        if row.doc_id in quality_labels
    ]
    for label in (0, 1):
        is_correct = [
            row.kept == label
            for row in predictions
            if quality_labels[row.doc_id] == label
        ]
        assert sum(is_correct) >= accuracy * len(is_correct) > 0
