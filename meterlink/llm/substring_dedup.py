"""Remove duplicate word sequences using one compressed FM-index per shard.

Each shard indexes the distinct passages it receives and runs a backward search for every
document's passages. Matching statistics that reach the length threshold give the intervals to
remove. :mod:`meterlink.llm.repeats` partitions the text across shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlink.llm.arrays import (
    RaggedArray,
    intervals_to_mask,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from meterlink.llm.fm_index import FMIndex
from meterlink.llm.repeats import RepeatSearch, ShardingConfig, remove_repeats
from meterlink.llm.text import split_words, hash_words

MATCH_WORDS = 13
DEFAULT_SHARDING = ShardingConfig(batch_bytes=5 << 20)


def remove_repeated_words(
    docs: DataFrame,
    match_words: int = MATCH_WORDS,
    sharding: ShardingConfig = DEFAULT_SHARDING,
) -> DataFrame:
    """Remove every sequence of ``match_words`` words in ``text`` that occurs in a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Returns one row per input row, with
    ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (maximal word ranges, zero-based and
    end-exclusive) and ``kept_text`` (the remaining words joined by single spaces). Matches are
    computed on the original input and never cross document boundaries.

    Null text has no words, and long texts are not truncated. Rows that share an id, such as
    duplicate rows, are not deduplicated against each other. Rows with a null id have no ordering,
    so nothing is removed from them. Empty input returns no rows. Other columns are ignored.
    """
    search = RepeatSearch(
        WordSequence, match_words, -(-match_words // 3), ShardIndex, sharding
    )
    return remove_repeats(docs, search).selectExpr(
        "doc_id",
        "size AS n_words",
        "n_removed",
        "removed_spans",
        "rtrim(CAST(kept AS string)) AS kept_text",
    )


class WordSequence:
    """A batch of texts represented as sequences of words."""

    def __init__(self, texts: RaggedArray) -> None:
        self.words, self.offsets = split_words(texts)

    def codes(self) -> np.ndarray:
        return hash_words(self.words)

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        return RaggedArray.cut(
            self.words.values, self.words.offsets[starts], self.words.offsets[ends]
        )


class ShardIndex:
    """Finds duplicate windows in a shard's fragments, which usually arrive in a single batch.

    An FM-index does not support appends, so it is rebuilt for each batch. The new index includes
    only those earlier fragments that contain the first occurrence of a window, so it stays small
    regardless of how many duplicates the shard processes.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._passages = pa.array([], pa.large_binary())
        self._doc_ids = np.empty(0, np.int64)

    def repeated_windows(
        self, fragments: WordSequence, doc_ids: np.ndarray
    ) -> np.ndarray:
        batch = fragments.words.regroup(fragments.offsets).to_binary()
        passages = pa.concat_arrays([self._passages, batch]).dictionary_encode()
        passage_ids = passages.indices.to_numpy()
        _, first_indices = np.unique(passage_ids, return_index=True)
        first_docs = np.append(self._doc_ids, doc_ids)[first_indices]

        words, offsets = split_words(RaggedArray.from_arrow(passages.dictionary))
        texts = RaggedArray(words.distinct()[1] + 1, offsets)
        existing_ids, batch_ids = np.split(passage_ids, [len(self._passages)])
        queries = texts.take(batch_ids)
        starts, ends = FMIndex(texts, first_docs).long_matches(
            queries, doc_ids, self._window
        )

        window_counts = queries.lengths - self._window + 1
        is_duplicate_start = intervals_to_mask(
            starts, ends - self._window + 1, len(queries.values)
        )
        is_duplicate = is_duplicate_start[
            concat_ranges(queries.offsets[:-1], window_counts)
        ]

        retained_ids = np.union1d(
            existing_ids,
            batch_ids[row_sums(~is_duplicate, lengths_to_offsets(window_counts)) > 0],
        )
        self._passages, self._doc_ids = (
            passages.dictionary.take(retained_ids),
            first_docs[retained_ids],
        )
        return is_duplicate
