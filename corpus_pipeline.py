"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous one's output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return the columns of ``documents``; extra columns are dropped, regardless of name.
Every stage processes the full text, accepts nulls in any column, and maps empty input to empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from meterlink.llm import byte_bpe, simhash
from meterlink.llm.decontamination import find_contamination
from meterlink.llm.inputs import BYTE_RANKS, read_input, tokenizer_path
from meterlink.llm.language_id import fit_language_model, identify_language
from meterlink.llm.pii import detect_pii
from meterlink.runtime import materialize, ensure_min_parallelism

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose text is null, has no letters, or matches no corpus language.

    The language model is fitted on the documents' own labels, and a null ``lang`` is filled with
    the prediction. Duplicate rows are either all kept or all dropped.
    """
    docs = _documents(docs)
    accepted_df = identify_language(docs, fit_language_model(docs)).filter(
        "NOT rejected"
    )
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the lowest id, nulls last.

    Exact duplicates count as a cluster, as do all texts that are null or contain no words.
    """
    return simhash.drop_near_duplicates(_documents(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a passage from the ``benchmark`` table.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    flagged_df = find_contamination(
        _documents(docs), read_input(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    No rows are dropped. Rows without detected PII, including those with null text, are unchanged.
    """
    has_no_pii = size("pii_spans") == 0
    redacted_columns = {
        "text": when(has_no_pii, col("text")).otherwise(col("redacted_text")),
        "n_chars": when(has_no_pii, col("n_chars")).otherwise(length("redacted_text")),
    }
    return (
        detect_pii(_documents(docs))
        .withColumns(redacted_columns)
        .select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty. ``lossless`` flags an exact round trip."""
    round_trip_df = byte_bpe.round_trip(_documents(docs), tokenizer_path(BYTE_RANKS))
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return round_trip_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to shared scratch space."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _documents(docs: DataFrame) -> DataFrame:
    return ensure_min_parallelism(docs.select(*DOCUMENT_COLUMNS))
