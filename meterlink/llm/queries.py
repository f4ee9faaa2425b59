"""Queries that run each corpus operator on ``documents`` and return one summary row per document.

Texts, spans and token ids are summarised as counts and digests so that runs are cheap to compare.
The underlying operators return the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from meterlink.llm import byte_bpe, pii, quality_rules
from meterlink.llm.decontamination import find_contamination
from meterlink.llm.inputs import (
    BYTE_RANKS,
    WORD_TOKENIZER,
    read_documents,
    read_input,
    tokenizer_path,
)
from meterlink.llm.language_id import fit_language_model, identify_language
from meterlink.llm.quality_classifier import classify_quality
from meterlink.llm.simhash import find_near_duplicate_groups
from meterlink.llm.substring_dedup import remove_repeated_words
from meterlink.llm.suffix_dedup import remove_repeated_bytes
from meterlink.llm.token_files import read_token_files, write_token_files
from meterlink.runtime import new_scratch_path

END_OF_DOCUMENT_ID = 2


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's statistics, whether it fails a base rule, and whether it passes all rules."""
    evaluated = quality_rules.apply_quality_rules(
        read_input(spark, folder, "documents"), statistics=True
    )
    statistics = {name: col(name) for name in quality_rules.STATISTICS}
    base_failed = quality_rules.first_failed_rule(
        quality_rules.BASE_RULES, statistics
    ).isNotNull()
    return evaluated.select(
        "doc_id", *statistics, base_failed.alias("base_failed"), "kept"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", "lang", _is_held_out()
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    docs = read_input(spark, folder, "documents")
    write_token_files(
        docs,
        output_path,
        tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    tokens = read_token_files(spark, output_path)
    return tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents and hash the remaining bytes."""
    return remove_repeated_bytes(read_input(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality by co-training, excluding ``held_out`` labels from training."""
    labels = read_input(spark, folder, "labels").filter(~_is_held_out())
    return classify_quality(read_documents(spark, folder), labels).select(
        "*", _is_held_out()
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest for the four base PII types, plus all PII spans."""
    base_kinds = [recogniser.kind for recogniser in pii.BASE_RECOGNISERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return pii.detect_pii(read_documents(spark, folder)).select(
        "doc_id",
        *[_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each text with byte-level BPE, then hash the token ids and decoded bytes."""
    return byte_bpe.round_trip(
        read_documents(spark, folder), tokenizer_path(BYTE_RANKS)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matching items."""
    benchmark = read_input(spark, folder, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(read_documents(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduplicated = remove_repeated_words(read_input(spark, folder, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def _is_held_out() -> Column:
    """Flag a deterministic 25% of ids as held out from training, for measuring accuracy."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2).alias("held_out")


def _array_size(column: Column | str) -> Column:
    return size(column).cast("long")
