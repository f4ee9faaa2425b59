"""Tests for SimHash deduplication with multi-index hashing, against an all-pairs reference."""

from random import Random

import pytest

from meterlink.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from meterlink.operators.graph import connected_components
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, prose
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import (
    SKEW_JOIN_CONF,
    fail_first_attempt,
    make_df,
    settings,
    get_shuffled_columns,
)
from tests.support.plain_loads import group_by_key


def flip_random_bits(rng, value, n_bits, bit_width=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))


def table(spark, fingerprints):
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    return make_df(spark, "fingerprint long", zip(signed))


@pytest.mark.parametrize(("distance", "segments"), [(4, 3), (4, 2), (1, 3), (7, 5)])
def test_near_duplicate_components_match_brute_force(spark, distance, segments):
    rng = Random(1)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(700):
        fingerprints.append(
            flip_random_bits(
                rng, rng.choice(fingerprints), rng.randint(1, distance + 2)
            )
        )
    edges_df = find_near_duplicate_edges(
        table(spark, set(fingerprints)), distance, segments, chunk_size=3
    )

    labels = collect_rows(connected_components(edges_df))
    components = group_by_key(labels, lambda label: label[1]).values()
    actual = {frozenset(node % 2**64 for node, _ in members) for members in components}
    assert actual == {
        group
        for group in brute_force.find_fingerprint_components(fingerprints, distance)
        if len(group) > 1
    }


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    edges_df = find_near_duplicate_edges(table(spark, range(4_096)), 4)
    assert edges_df.count() < 10 * 4_096
    assert (
        connected_components(edges_df).groupBy("component").count().first()["count"]
        == 4_096
    )


def test_groups_near_duplicates_despite_task_failures(spark):
    text = prose(1, 3_000)
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(7, text), (3, f"{text} more"), (9, text.upper()), (1, prose(2))],
    )
    groups_df = find_near_duplicate_groups(fail_first_attempt(docs_df)).drop(
        "fingerprint"
    )
    assert_rows(groups_df, [(7, 3), (3, 3), (9, 3), (1, 1)])


def test_dedup_keeps_exactly_one_row_per_group(spark):
    text_a = prose(1)
    text_b = prose(2)
    text_c = prose(3)
    rows = [
        (2, text_a),
        (2, text_a),
        (2, text_a.upper()),
        (5, text_a),
        (None, text_a),
        (2, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (8, None), (9, ""), (9, " ")]
    docs_df = make_df(
        spark, f"{DOCS_SCHEMA}, key string", [(*row, "own") for row in rows]
    )
    deduped_df = drop_near_duplicates(docs_df).selectExpr(
        "doc_id", "lower(text)", "key"
    )
    expected = [
        (2, text_a.lower()),
        (2, text_b.lower()),
        (None, text_c.lower()),
        (8, None),
    ]
    assert_rows(deduped_df, [(*row, "own") for row in expected])


def test_dedup_shuffles_documents_once(spark, odd_corpus):
    deduped_df = drop_near_duplicates(
        spark.read.parquet(f"{odd_corpus}/documents.parquet")
    )
    with settings(spark, SKEW_JOIN_CONF):
        assert len(get_shuffled_columns(deduped_df, "documents.parquet")) == 1
