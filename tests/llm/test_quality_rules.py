"""Tests for the quality rule cascade: filter results, rule ordering and physical plan."""

import re

from pyspark.sql.functions import coalesce, lit, raise_error

from meterlink.llm.quality_rules import (
    RULES,
    Rule,
    RuleEstimate,
    profile_rules,
    first_failed_rule,
    apply_quality_rules,
    build_text_metrics,
    order_rules,
)
from tests.llm.corpora import DOCS_SCHEMA, prose
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df, get_physical_plan

# Synthetic low-quality texts, each keyed by the first rule it fails.
LOW_QUALITY_TEXTS = {
    "too_few_words": prose(1, 49),
    "repeated_phrases": f"{prose(2, 30)} {prose(2, 30)}",
    "odd_word_length": " ".join(word * 9 for word in prose(3).split()),
    "many_symbols": prose(4).replace(" ", "# "),
    "repeated_lines": prose(5) + f"\n{'x' * 120}" * 4,
    "mostly_capitals": prose(6).upper(),
    "few_real_words": f"{prose(7, 40)} {' '.join(map(str, range(100, 140)))}",
    "bullet_list": "- " + prose(8).replace("\n", "\n- "),
    "cut_off_lines": prose(9).replace(".", "..."),
    "placeholder_text": f"{prose(10)} Lorem Ipsum",
}


def test_rules_reject_low_quality_texts_regardless_of_order(spark):
    cases = [
        *LOW_QUALITY_TEXTS.items(),
        (None, prose(11, 50)),
        ("too_few_words", None),
        ("too_few_words", ""),
    ]
    docs_df = make_df(spark, "expected string, text string", cases)
    failures_df = docs_df.select(
        first_failed_rule(RULES, build_text_metrics(coalesce("text", lit("")))),
        "expected",
    )
    assert [actual for actual, _ in collect_rows(failures_df)] == [
        expected for _, expected in collect_rows(failures_df)
    ]
    for rules in (RULES, RULES[::-1]):
        result_df = apply_quality_rules(docs_df, rules).select("expected", "kept")
        assert_rows(result_df, [(name, name is None) for name, _ in cases])


def test_evaluation_short_circuits_after_first_failure(spark):
    raising_rule = Rule("explosive", lambda _: raise_error(lit("evaluated")).isNull())
    docs_df = make_df(spark, DOCS_SCHEMA, [(1, "short")])
    assert collect_rows(
        docs_df.select(
            first_failed_rule(
                [RULES[0], raising_rule], build_text_metrics(docs_df.text)
            )
        )
    ) == [("too_few_words",)]


def test_rules_are_ordered_by_rejection_rate_per_cost():
    rule_stats = [(0.5, 1_000), (0.0, 900), (0.1, 10), (0.0, 5), (0.1, 10)]
    estimates = [
        RuleEstimate(rule, *stats)
        for rule, stats in zip(RULES, rule_stats, strict=False)
    ]
    assert order_rules(estimates) == [RULES[index] for index in (2, 4, 0, 3, 1)]


def test_profiling_estimates_rule_cost_and_selectivity(spark):
    cheap_rule = Rule("cheap", lambda metrics: metrics["text"].startswith("!"))
    sample_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(n, "!" * (n % 4 == 0) + prose(n, 5_000)) for n in range(40)],
    )
    costly_estimate, cheap_estimate = profile_rules(
        sample_df, [RULES[1], cheap_rule], build_text_metrics(sample_df.text)
    )
    assert (costly_estimate.rejection_rate, cheap_estimate.rejection_rate) == (0, 0.25)
    assert costly_estimate.nanoseconds > cheap_estimate.nanoseconds > 0


def test_plan_has_no_python_udfs_or_shuffles(spark, typical):
    result_df = apply_quality_rules(
        spark.read.parquet(f"{typical}/documents.parquet"), statistics=True
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(result_df.where("kept"))
    )
