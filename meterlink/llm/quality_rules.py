"""Heuristic quality rules, evaluated as a short-circuit cascade of built-in Spark expressions.

A document is kept if no rule rejects it, so evaluation can stop at the first failed rule. Rules are
ordered by rejection rate per unit of cost, both estimated from a sample. The order affects only
performance and which failed rule is reported, never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    java_method,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from meterlink.llm.columns import sanitized_text, with_struct_fields

SAMPLE_SIZE = 2_000
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_ALPHA_WORD_PATTERN = (
    r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])"
)
_BULLET_LINE_PATTERN = r"^[\x20\x09]*[-*•‣◦·]"
_REPEAT_WINDOW = 3

TextMetrics = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named ``rejects`` predicate over :func:`build_text_metrics`; null is treated as false."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's standalone rejection rate and mean runtime per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejection_rate / max(self.nanoseconds, 1.0)


BASE_RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(2, 15),
    ),
    Rule("many_symbols", lambda m: m["n_symbols"] > 0.1 * m["n_words"]),
    Rule("repeated_lines", lambda m: m["dup_line_chars"] > 0.3 * m["n_chars"]),
    Rule("mostly_capitals", lambda m: m["n_capitals"] > 0.4 * m["word_chars"]),
    Rule("few_real_words", lambda m: m["n_letterless_words"] > 0.3 * m["n_words"]),
    Rule("bullet_list", lambda m: m["n_bullet_lines"] > 0.9 * m["n_lines"]),
    Rule(
        "cut_off_lines",
        lambda m: 2 * m["n_ellipsis_lines"] > greatest(m["n_lines"], lit(2)),
    ),
    Rule("placeholder_text", lambda m: lower(m["text"]).contains("lorem ipsum")),
)


def build_text_metrics(text: Column) -> dict[str, Column]:
    """Build the metric expressions available to rules. Only those a rule uses are evaluated.

    Words are split on ASCII whitespace, and blank lines are excluded from line metrics.
    """
    words = _words(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def count_matching_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(lines, predicate))

    def measure_duplicate_lines(metric: Callable[[Column], Column]) -> Column:
        return _evaluate_once(
            lines,
            lambda all_lines: metric(all_lines) - metric(array_distinct(all_lines)),
        )

    counts = {
        **_word_counts(words),
        "n_chars": length(text),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
        "n_letterless_words": regexp_count(text, lit(_NON_ALPHA_WORD_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": measure_duplicate_lines(F.size),
        "dup_line_chars": measure_duplicate_lines(_total_length),
        "n_bullet_lines": count_matching_lines(
            lambda line: line.rlike(_BULLET_LINE_PATTERN)
        ),
        "n_ellipsis_lines": count_matching_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
    }
    return {
        "text": text,
        **{name: count.cast("long") for name, count in counts.items()},
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, splitting each ``text`` into words only once.

    The columns count words, code points within words, symbols in ``#*$%&|<>``, lines that duplicate
    an earlier line, and words covered by three-word windows that occur more than once.
    """
    base_metrics = build_text_metrics(sanitized_text())

    def build_statistics_struct(words: Column) -> Column:
        metrics = base_metrics | _word_counts(words)
        return struct(*[metrics[name].cast("long").alias(name) for name in STATISTICS])

    return with_struct_fields(
        docs,
        _evaluate_once(_words(sanitized_text()), build_statistics_struct),
        STATISTICS,
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    statistics: bool = False,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add ``kept`` and ``failed_rule``, the first rule in the cascade that rejects the ``text``.

    If ``statistics`` is true, the :func:`with_statistics` columns are added for every document and
    reused by the rules. Rule order is chosen by profiling about ``sample_size`` documents.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Null text is
    treated as empty, text is never truncated, and empty input produces empty output. Other columns
    pass through unless overwritten by an output column of the same name.
    """
    metrics = build_text_metrics(sanitized_text())
    sample = _sample_documents(docs.select("text"), sample_size)
    if statistics:
        metrics |= {name: col(name) for name in STATISTICS}
        docs = with_statistics(docs)
        sample = with_statistics(sample)
    cascade = order_rules(profile_rules(sample, rules, metrics))

    def build_result(failed_rule: Column) -> Column:
        return struct(
            failed_rule.isNull().alias("kept"), failed_rule.alias("failed_rule")
        )

    return with_struct_fields(
        docs,
        _evaluate_once(first_failed_rule(cascade, metrics), build_result),
        ["kept", "failed_rule"],
    )


def first_failed_rule(rules: Sequence[Rule], metrics: TextMetrics) -> Column:
    """Return the name of the first failed rule, or null. Later rules are not evaluated."""
    failures = [when(rule.rejects(metrics), rule.name) for rule in rules]
    return coalesce(*failures, lit(None).cast("string"))


def profile_rules(
    sample: DataFrame, rules: Sequence[Rule], metrics: TextMetrics
) -> list[RuleEstimate]:
    """Measure each rule's rejection rate and mean runtime on a sample, timed on the executors."""
    if not rules:
        return []
    # One row per document and rule keeps Spark from sharing work between the rules being timed.
    trials = sample.withColumn("rule", explode(lit(list(range(len(rules))))))
    outcomes = [
        when(trials.rule == i, rule.rejects(metrics)) for i, rule in enumerate(rules)
    ]
    rejected = coalesce(*outcomes, lit(False)).cast("int")
    timed_result = struct(
        _nano_time().alias("began"),
        rejected.alias("rejected"),
        _nano_time().alias("ended"),
    )
    means = (
        trials.select("rule", inline(array(timed_result)))
        .groupBy("rule")
        .agg(avg("rejected"), avg(col("ended") - col("began")))
    )
    stats_by_rule = {rule_index: stats for rule_index, *stats in means.collect()}
    return [
        RuleEstimate(rule, *stats_by_rule.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejections per cost, then by lowest cost, then by input order."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (-estimate.rejection_per_cost, estimate.nanoseconds),
    )
    return [estimate.rule for estimate in ranked]


def _sample_documents(docs: DataFrame, size: int) -> DataFrame:
    return docs.sample(fraction=min(1.0, size / max(docs.count(), 1)), seed=0)


def _nano_time() -> Column:
    return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``func`` or its nested lambdas reference it."""
    return transform(array(value), func)[0]


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _total_length(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _word_counts(words: Column) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": _total_length(words),
        "n_repeat_words": _evaluate_once(
            _evaluate_once(words, _sorted_windows), _count_words_in_repeated_windows
        ),
    }


def _sorted_windows(words: Column) -> Column:
    """Encode each window as its words followed by its position, sorted so duplicates are adjacent."""

    def encode_window(first_word: Column, position: Column) -> Column:
        next_words = [words[position + offset] for offset in range(1, _REPEAT_WINDOW)]
        return concat_ws(" ", first_word, *next_words, position.cast("string"))

    num_windows = greatest(F.size(words) - (_REPEAT_WINDOW - 1), lit(0))
    return sort_array(transform(F.slice(words, 1, num_windows), encode_window))


def _count_words_in_repeated_windows(entries: Column) -> Column:
    def filter_repeated(windows: Column) -> Column:
        def matches_adjacent(_: Column, i: Column) -> Column:
            return (windows[i] == get(windows, i - 1)) | (
                windows[i] == get(windows, i + 1)
            )

        return F.filter(entries, matches_adjacent)

    def word_positions(entry: Column) -> Column:
        start = substring_index(entry, " ", -1).cast("int")
        return sequence(start, start + (_REPEAT_WINDOW - 1))

    windows = transform(
        entries, lambda entry: substring_index(entry, " ", _REPEAT_WINDOW)
    )
    return F.size(
        array_distinct(
            flatten(transform(_evaluate_once(windows, filter_repeated), word_positions))
        )
    )
