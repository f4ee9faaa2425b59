"""End-to-end and per-stage tests for the corpus pipeline."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from meterlink.llm import byte_bpe, decontamination, pii, substring_dedup, suffix_dedup
from tests.llm import brute_force
from tests.llm.corpora import BENCHMARK, make_edge_case_documents, prose, write_corpus
from tests.support.compare import assert_rows


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_docs = [
        (n, prose(n, 300, lang), lang) for n, lang in enumerate(["north", "south"] * 15)
    ]
    dirty_docs = [
        (50, "θψω ζξφ πδγ " * 90, None),
        (51, None, "north"),
        (52, prose(0, 300).upper(), "north"),
        (53, f"{prose(53, 300)} {BENCHMARK[0][1]}", "north"),
        (54, f"{prose(54, 300)} made.up@example.org", "north"),
        (55, prose(55, 300, "south"), None),
    ]
    expected_docs = [
        *clean_docs,
        (54, f"{prose(54, 300)} [EMAIL]", "north"),
        (55, dirty_docs[5][1], "south"),
    ]

    corpus_dir = write_corpus(
        tmp_path, clean_docs + dirty_docs + clean_docs[:2], BENCHMARK
    )
    result_df = corpus_pipeline.run(spark, corpus_dir)
    encode = brute_force.build_byte_encoding().encode_ordinary
    expected = [
        (n, lang, brute_force.packed(encode(text)), True)
        for n, text, lang in expected_docs
    ]
    assert_rows(result_df.select("doc_id", "lang", "token_ids", "lossless"), expected)


def surviving_ids(stage):
    docs = [row[:2] for row in make_edge_case_documents()]
    if stage is corpus_pipeline.drop_near_duplicates:
        groups = brute_force.find_fingerprint_components(
            [brute_force.fingerprint(text) for _, text in docs], 4
        )
        min_doc_ids = {
            int(fingerprint, 16): min_id
            for _, fingerprint, min_id in brute_force.simhash_groups(docs)
        }
        return [min_doc_ids[min(group)] for group in groups]
    if stage is corpus_pipeline.drop_benchmark_leaks:
        return [
            row[0] for row in brute_force.benchmark_hits(docs, BENCHMARK) if not row[2]
        ]
    return [doc_id for doc_id, _ in docs]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, odd_corpus, empty_corpus, name, stage
):
    edge_case_df, empty_df = (
        stage(spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir)
        for corpus_dir in (odd_corpus, empty_corpus)
    )
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
    if name != "byte_bpe":
        assert (
            edge_case_df.dtypes
            == spark.read.parquet(f"{odd_corpus}/documents.parquet").dtypes[:5]
        )
    if name == "language_id":
        assert edge_case_df.filter("doc_id BETWEEN 0 AND 59").count() == 63
        assert edge_case_df.filter(
            r"lang IS NULL OR NOT coalesce(text, '') RLIKE '\\p{L}'"
        ).isEmpty()
    else:
        assert_rows(edge_case_df.select("doc_id"), zip(surviving_ids(stage)))


def test_executor_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['meterlink'] = None; pickle.load(sys.stdin.buffer)"
    index_classes = [
        suffix_dedup.TieredSuffixIndex,
        substring_dedup.ShardIndex,
        decontamination.WuManber,
    ]
    pickled_code = cloudpickle.dumps(
        [*index_classes, byte_bpe.merge_pairs, pii.find_spans]
    )
    subprocess.run([sys.executable, "-c", script], input=pickled_code, check=True)
