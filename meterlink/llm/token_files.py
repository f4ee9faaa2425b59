"""Tokenise a corpus into Simple-8b files ordered by document id, and read them back.

The output folder contains the token files and ``manifest``, a Parquet table listing each file and
its offset in the global token stream. The manifest is written last, and unlisted files are ignored.

Each file starts with the 8-byte ``MAGIC``, followed by the lengths of six arrays and then the
arrays themselves, all as little-endian 64-bit integers:

1. the document ids, with nulls stored as 0;
2. the indices of the null ids in that array;
3. each document's token offset, followed by the total token count;
4. to 6. the block offsets, words and escapes of :mod:`meterlink.llm.simple8b`.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from meterlink.folders import Folder
from meterlink.llm import simple8b
from meterlink.llm.arrays import RaggedArray, slice_by_size, lengths_to_offsets
from meterlink.llm.columns import sanitized_text
from meterlink.llm.piece_cache import TOKEN_ID_DTYPE, PieceCache
from meterlink.llm.tasks import (
    ROW_BYTES,
    BATCH_BYTES,
    map_batches,
    cache_per_worker,
    rebatch_by_size,
)
from meterlink.llm.text import SPACE, split_words
from meterlink.runtime import materialize
from meterlink.sources.files import create_file, open_file, task_count

MAGIC = b"S8BTOK01"
MANIFEST = "manifest"
TOKENS_PER_FILE = 1 << 22

_NUM_ARRAYS = 6
_TOKENS_PER_BATCH = 1 << 19
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_WORD_SPLIT_PROBE_TEXT = f" One  two\tit's,\n\n3 (four) five.six. {_LATIN_LETTERS} "


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    by_word: bool = False,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenise each ``text``, append ``eos_token_id``, and write the tokens in ``doc_id`` order.

    Null text is treated as empty and produces only the EOS token. Ids sort ascending with nulls
    first, ties are broken by text hash, and duplicate rows are preserved. Long texts are not
    truncated. Empty input produces an empty manifest. Other columns are ignored.

    Args:
        folder: A new output folder on storage accessible to all executors.
        tokenizer_path: Path to a ``tokenizers`` JSON file. Only the driver needs access to it.
        by_word: Encode each distinct word once, which is several times faster. Requires a
            tokenizer that drops whitespace and splits on it and between letters and punctuation.
        tokens_per_file: Approximate token count per file. Documents are never split across files.

    Raises:
        FileExistsError: If the folder already exists.
        ValueError: If ``by_word`` changes the token ids of a sample text.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    if by_word and not _Encoder(tokenizer_json, by_word).ignores_white_space():
        raise ValueError(
            "this tokenizer encodes white space, so it cannot work word by word"
        )
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(target.uri)
    target.create()
    uri = target.uri
    get_encoder = cache_per_worker(spark, _Encoder, tokenizer_json, by_word)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        encoded_batches = (
            (
                batch["doc_id"],
                get_encoder().encode(batch["text"]).terminated(eos_token_id),
            )
            for batch in rebatch_by_size(batches, "text", BATCH_BYTES, ROW_BYTES)
        )
        for file_index, (doc_ids, tokens) in enumerate(
            _batch_into_files(encoded_batches, tokens_per_file)
        ):
            # Task retries are idempotent: the same rows in the same order produce the same files.
            file_name = f"part-{partition_id:06d}-{file_index:05d}.s8b"
            with create_file(f"{uri}/{file_name}") as stream:
                _write_file(stream, doc_ids, tokens)
                size_bytes = stream.tell()
            yield [file_name], [partition_id], [token_offset], [len(tokens)], [
                len(tokens.values)
            ], [size_bytes]
            token_offset += len(tokens.values)

    sort_keys = [col("doc_id"), xxhash64("text")]
    df = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys, "text")
    schema = (
        "file string, part int, start long, n_docs long, n_tokens long, size_bytes long"
    )
    files = materialize(map_batches(df, write_partition, schema), "token-files")
    _with_global_offsets(files).write.parquet(f"{uri}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's offset in the global token stream. ``token_ids`` includes the EOS
    token and is packed as little-endian unsigned 32-bit integers.
    """
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{uri}/{entry['file']}") as stream:
                doc_ids, offsets, packed = _read_file(stream)
            for row_slice in slice_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                values = simple8b.unpack(packed, bounds[0], bounds[-1]).astype(
                    TOKEN_ID_DTYPE
                )
                tokens = RaggedArray(values, bounds - bounds[0])
                yield doc_ids[row_slice], entry["start"] + bounds[
                    :-1
                ], tokens.lengths, tokens.to_binary()

    manifest = spark.read.parquet(f"{uri}/{MANIFEST}")
    num_partitions = task_count(
        spark, manifest.agg(F.sum("size_bytes")).first()[0] or 0
    )
    files = manifest.select("file", "start").repartition(num_partitions)
    return map_batches(
        files,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


class _Encoder:
    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache(self._encode_words) if by_word else None
        self._prepared = {
            ord(letter): self._prepare(letter) for letter in _LATIN_LETTERS
        }

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._cache is None:
            return self._encode_whole(texts)
        words, offsets = split_words(
            _separate_punctuation(RaggedArray.from_arrow(texts))
        )
        return self._cache.token_ids(words).regroup(offsets)

    def ignores_white_space(self) -> bool:
        sample = pa.array([_WORD_SPLIT_PROBE_TEXT])
        return np.array_equal(
            self.encode(sample).values, self._encode_whole(sample).values
        )

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return RaggedArray.from_bytes(
            [np.array(enc.ids, TOKEN_ID_DTYPE).tobytes() for enc in encodings],
            TOKEN_ID_DTYPE,
        )

    def _prepare(self, letter: str) -> str:
        """Apply the tokenizer's normaliser and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        pieces = (
            [(letter, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)
        )
        return "".join(piece for piece, _ in pieces)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        packed = []
        for word in b"".join(words).decode().split(" ")[:-1]:
            # A run of Latin letters is one piece, so it can skip the slow normaliser and pre-tokenizer.
            if word.strip(_LATIN_LETTERS):
                ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            else:
                ids = [token.id for token in tokenize(word.translate(self._prepared))]
            packed.append(struct.pack(f"<{len(ids)}I", *ids))
        return packed


def _separate_punctuation(texts: RaggedArray) -> RaggedArray:
    """Insert a space between a-z and a following full stop or comma to reduce word cardinality."""
    data = texts.values
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    offsets = texts.offsets + np.searchsorted(positions, texts.offsets)
    return RaggedArray(np.insert(data, positions, SPACE), offsets)


def _batch_into_files(
    encoded_batches: Iterable[tuple[pa.Array, RaggedArray]], tokens_per_file: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    doc_ids, tokens, token_count = [], [], 0
    for batch_doc_ids, batch_tokens in encoded_batches:
        doc_ids.append(batch_doc_ids)
        tokens.append(batch_tokens)
        token_count += len(batch_tokens.values)
        if token_count >= tokens_per_file:
            yield pa.concat_arrays(doc_ids), RaggedArray.stack(tokens)
            doc_ids, tokens, token_count = [], [], 0
    if tokens:
        yield pa.concat_arrays(doc_ids), RaggedArray.stack(tokens)


def _with_global_offsets(files: DataFrame) -> DataFrame:
    """Convert each file's ``start`` from a partition-local to a global token offset."""
    totals = sorted(files.groupBy("part").sum("n_tokens").collect())
    offsets = lengths_to_offsets(np.array([total for _, total in totals], np.int64))[
        :-1
    ]
    partition_offsets = pa.table(
        {"part": [partition_id for partition_id, _ in totals], "earlier": offsets}
    )
    partition_offsets = files.sparkSession.createDataFrame(
        partition_offsets, "part int, earlier long"
    )
    joined = files.join(partition_offsets, "part").withColumn(
        "start", col("start") + col("earlier")
    )
    return joined.drop("part", "earlier")


def _write_file(stream: BinaryIO, doc_ids: pa.Array, tokens: RaggedArray) -> None:
    packed = simple8b.pack(tokens.values)
    arrays = [
        doc_ids.fill_null(0).to_numpy(),
        pc.indices_nonzero(doc_ids.is_null()).to_numpy(),
        tokens.offsets,
        packed.block_offsets,
        packed.words,
        packed.escapes,
    ]
    stream.write(MAGIC)
    for array in (np.array([len(array) for array in arrays]), *arrays):
        stream.write(array.astype("<u8", copy=False).tobytes())


def _read_file(stream: BinaryIO) -> tuple[pa.Array, np.ndarray, simple8b.PackedValues]:
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    lengths, body = np.split(np.frombuffer(stream.read(), "<u8"), [_NUM_ARRAYS])
    if len(lengths) < _NUM_ARRAYS or lengths.sum() != len(body):
        raise ValueError("the token file is incomplete")
    ids, null_indices, offsets, block_offsets, words, escapes = np.split(
        body, np.cumsum(lengths[:-1], dtype=int)
    )
    doc_ids = pa.array(ids.view("<i8"), mask=np.isin(np.arange(len(ids)), null_indices))
    return (
        doc_ids,
        offsets.view("<i8"),
        simple8b.PackedValues(words, block_offsets, escapes),
    )
