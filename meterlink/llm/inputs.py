"""Input tables and tokenizer files for the predefined corpus queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterlink.runtime import ensure_min_parallelism
from meterlink.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with at least one partition per core."""
    return ensure_min_parallelism(read_input(spark, data_dir, "documents"))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
