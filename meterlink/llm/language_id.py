"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Each text is represented as an L2-normalised vector of hashed character n-grams. Multiple centroids
per language cover different scripts and styles. The prediction is the language of the centroid with
the highest cosine similarity, and is rejected if it scores far below that language's training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    lit,
    log2,
    percentile,
    pmod,
    xxhash64,
)

from meterlink.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    splitmix64,
)
from meterlink.llm.columns import sanitized_text
from meterlink.llm.tasks import (
    ROW_BYTES,
    with_python_columns,
    map_batches,
    cache_per_worker,
    rebatch_by_size,
)
from meterlink.llm.text import (
    LETTER,
    SPACE,
    all_characters,
    character_classes,
    decode_code_points,
)

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes 128 KiB per centroid.
MAX_LANGUAGES = 500

# Small enough for a batch's n-grams to fit in the CPU cache during sorting.
_BATCH_BYTES = 1 << 18
_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = 0x9E3779B1
_WORD_BOUNDARY = 2
_KMEANS_ITERATIONS = 10
# Scores are compared among texts of similar length: bin b starts at 2^b letters.
_NUM_LENGTH_BINS = 32
# With fewer distinct texts than this, a few outliers would determine a bin's quartile.
_MIN_TEXTS_PER_BIN = 20
# One quoted phrase can dominate a text shorter than this, so its threshold falls by up to half.
_MIN_RELIABLE_LETTERS = 200


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, their languages, and the minimum cosine similarity per centroid and length bin."""

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    least_scores: np.ndarray


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1_000,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Fit a language identification model using only the ``text`` and ``lang`` columns.

    Document frequencies and rejection thresholds are computed from all labelled rows, including
    duplicates. Rows with a null language or no letters are ignored. If no rows remain, the model
    has no languages.

    Args:
        centroids_per_language: Maximum number of clusters per language.
        sample_per_language: Maximum number of distinct texts per language used for clustering.
        tolerance: A text is rejected if its cosine similarity is below this fraction of the lower
            quartile for labelled texts in its predicted language and length bin. Bins with too few
            distinct texts fall back to the nearest bin that has enough.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = docs.filter(col("lang").isNotNull())
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    labelled_df = labelled_df.filter(col("text").rlike(r"\p{L}")).select(
        sanitized_text().alias("text"), col("lang").cast("string")
    )
    idf = _compute_idf(labelled_df)
    sample_df = _sample_by_language(labelled_df, sample_per_language)
    languages, centroids = _fit_centroids(sample_df, idf, centroids_per_language)
    model = LanguageModel(
        idf, languages, centroids, np.zeros((len(centroids), _NUM_LENGTH_BINS))
    )
    return replace(
        model, least_scores=tolerance * _compute_lower_quartiles(labelled_df, model)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify ``text``, adding ``lang_pred``, ``score``, ``n_letters`` and ``rejected``.

    The score is the cosine similarity to the nearest centroid, with ties broken by language name.
    Rejected texts keep their prediction. Null texts and texts without letters are rejected as
    ``und`` with score 0. An empty model always predicts ``und`` but accepts any text with letters.

    Rows are scored independently, so duplicates and null ids are preserved. Texts are never
    truncated, and empty input gives empty output. Other columns pass through, except that any with
    the same name as an output column are overwritten.
    """
    get_classifier = cache_per_worker(
        docs.sparkSession, _LanguageClassifier, vars(model)
    )
    schema = "lang_pred string, score double, n_letters long, rejected boolean"
    return with_python_columns(
        docs,
        lambda texts: get_classifier().predict(texts),
        schema,
        step_bytes=_BATCH_BYTES,
    )


class _NgramVectoriser:
    """Converts texts to sparse vectors of n-grams over lower-case letters and word boundaries."""

    def __init__(self, idf: np.ndarray | None = None) -> None:
        self._idf = idf
        # Letters map to an odd-valued hash of their lower case, and non-letters to a word boundary.
        lowercase = decode_code_points(
            RaggedArray.from_arrow(pc.utf8_lower(all_characters()))
        ).values
        is_letter = character_classes() == LETTER
        self._codes = np.where(
            is_letter, splitmix64(lowercase).astype(np.uint32) | 1, _WORD_BOUNDARY
        )

    def count(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return the sorted feature indices, term frequencies and letter count for each text."""
        code_points = decode_code_points(
            RaggedArray.from_arrow(texts).terminated(SPACE)
        )
        codes = self._codes.take(code_points.values)
        is_letter = codes != _WORD_BOUNDARY
        keep_mask = is_letter | np.roll(is_letter, 1)
        codes = codes[keep_mask]
        offsets = lengths_to_offsets(row_sums(keep_mask, code_points.offsets))
        row_start_keys = np.arange(len(offsets), dtype=np.uint32) << _FEATURE_BITS
        row_keys = np.repeat(row_start_keys[:-1], np.diff(offsets))

        # Keys pack (row, feature). N-grams that cross a text boundary get a sentinel that sorts last.
        keys = np.full((_MAX_NGRAM_LENGTH, len(codes)), row_start_keys[-1])
        ngram_hashes = np.zeros_like(codes)
        for shift, ngram_keys in enumerate(keys):
            num_ngrams = max(0, len(codes) - shift)
            ngram_hashes = (
                ngram_hashes[:num_ngrams] + codes[shift:]
            ) * _HASH_MULTIPLIER
            np.bitwise_or(
                ngram_hashes >> (32 - _FEATURE_BITS),
                row_keys[:num_ngrams],
                out=ngram_keys[:num_ngrams],
            )
            invalid_counts = np.minimum(shift, np.diff(offsets))
            ngram_keys[concat_ranges(offsets[1:] - invalid_counts, invalid_counts)] = (
                row_start_keys[-1]
            )
        keys = keys.ravel()
        keys.sort()
        run_bounds = run_offsets(keys[: np.searchsorted(keys, row_start_keys[-1])])
        keys = keys[run_bounds[:-1]]
        features = RaggedArray(
            (keys % _NUM_FEATURES).astype(np.int64),
            np.searchsorted(keys, row_start_keys),
        )
        return features, np.diff(run_bounds), row_sums(is_letter, code_points.offsets)

    def weigh(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Like :meth:`count`, but with L2-normalised TF-IDF weights instead of term frequencies."""
        features, term_counts, letter_counts = self.count(texts)
        weights = (1 + np.log(term_counts, dtype=np.float32)) * self._idf[
            features.values
        ]
        norms = np.sqrt(row_sums(weights * weights, features.offsets))
        return features, weights / np.repeat(norms, features.lengths), letter_counts


class _LanguageClassifier:
    def __init__(self, fields: dict[str, np.ndarray]) -> None:
        self._model = LanguageModel(**fields)
        self._vectoriser = _NgramVectoriser(self._model.idf)

    def predict(self, texts: pa.Array) -> tuple:
        model = self._model
        features, weights, letter_counts = self._vectoriser.weigh(texts)
        if not len(model.centroids):
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                letter_counts,
                letter_counts == 0,
            )
        products = (
            centroid.take(features.values) * weights for centroid in model.centroids
        )
        similarities = np.array(
            [row_sums(product, features.offsets) for product in products]
        )
        nearest = similarities.argmax(axis=0)
        scores = similarities.max(axis=0).astype(float).clip(0, 1)
        length_bins = np.log2(np.maximum(letter_counts, 1)).astype(int)
        thresholds = model.least_scores[nearest, length_bins] * (
            letter_counts / _MIN_RELIABLE_LETTERS
        ).clip(0.5, 1)
        rejected = (letter_counts == 0) | (scores < thresholds)
        predictions = np.where(
            letter_counts == 0, UNDETERMINED, model.languages[nearest]
        )
        return predictions, scores, letter_counts, rejected


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    get_vectoriser = cache_per_worker(labelled_df.sparkSession, _NgramVectoriser)

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple]:
        # The extra last element holds the total document count.
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES, ROW_BYTES):
            features, _, _ = get_vectoriser().count(batch["text"])
            counts += np.append(
                np.bincount(features.values, minlength=_NUM_FEATURES), len(batch)
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = map_batches(
        labelled_df.select("text"),
        count_document_frequencies,
        "feature int, documents long",
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(_NUM_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _sample_by_language(labelled_df: DataFrame, num_buckets: int) -> DataFrame:
    """Hash each language's texts into ``num_buckets`` buckets and keep the minimum hash in each.

    Map-side aggregation and shuffling by bucket avoid sending a whole language to one task. Text
    is shuffled only for the sampled rows.
    """
    hashed_df = labelled_df.withColumn("hash", xxhash64("text"))
    bucket = pmod("hash", lit(num_buckets))
    min_hashes_df = hashed_df.groupBy("lang", bucket).agg(F.min("hash").alias("hash"))
    return hashed_df.join(
        broadcast(min_hashes_df), ["lang", "hash"], "left_semi"
    ).distinct()


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster each language's sample within a single task and return languages and centroids."""
    get_vectoriser = cache_per_worker(sample_df.sparkSession, _NgramVectoriser, idf)

    def vectorise(texts: pa.Array) -> tuple:
        features, weights, _ = get_vectoriser().weigh(texts)
        return features.to_lists(), RaggedArray(weights, features.offsets).to_lists()

    def fit_clusters(vectors: pa.Table) -> pa.Table:
        cluster_sums = _spherical_kmeans_sums(vectors.sort_by("hash"), num_clusters)
        return pa.table({"lang": vectors["lang"][:1], "sums": [cluster_sums.tobytes()]})

    vectors_df = with_python_columns(
        sample_df, vectorise, "features array<int>, weights array<float>"
    ).drop("text")
    cluster_rows = (
        vectors_df.groupBy("lang")
        .applyInArrow(fit_clusters, "lang string, sums binary")
        .collect()
    )
    sums_by_lang = {
        lang: np.frombuffer(data, np.float32).reshape(-1, _NUM_FEATURES)
        for lang, data in sorted(cluster_rows)
    }
    means = np.array(
        [_l2_normalise(sums.sum(axis=0)) for sums in sums_by_lang.values()]
    )

    languages, centroids = [], []
    for lang_idx, (lang, sums) in enumerate(sums_by_lang.items()):
        # Drop clusters that are closer to another language's mean, as their texts are mislabelled.
        valid_centroids = [
            row for row in _l2_normalise(sums) if (means @ row).argmax() == lang_idx
        ] or [means[lang_idx]]
        languages += [lang] * len(valid_centroids)
        centroids += valid_centroids
    return np.array(languages, object), np.array(centroids, np.float32).reshape(
        -1, _NUM_FEATURES
    )


def _spherical_kmeans_sums(vectors: pa.Table, num_clusters: int) -> np.ndarray:
    """Run spherical k-means on randomly ordered rows and return each cluster's vector sum."""
    features = vectors["features"].combine_chunks()
    active_features, col_indices = np.unique(
        features.flatten().to_numpy(), return_inverse=True
    )
    points = np.zeros((len(vectors), len(active_features)), np.float32)
    row_indices = features.value_parent_indices().to_numpy()
    points[row_indices, col_indices] = pc.list_flatten(vectors["weights"])

    sums = points[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (points @ _l2_normalise(sums).T).argmax(axis=1)
        sums = (assignments == np.unique(assignments)[:, None]).astype(
            np.float32
        ) @ points
    full_sums = np.zeros((len(sums), _NUM_FEATURES), np.float32)
    full_sums[:, active_features] = sums
    return full_sums


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _compute_lower_quartiles(
    labelled_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Return the 25th percentile score for each centroid's language, per length bin."""
    length_bin = floor(log2(greatest("n_letters", lit(1))))
    text_counts_df = (
        identify_language(labelled_df, model)
        .groupBy(
            "lang",
            length_bin.alias("band"),
            F.round("score", 3).alias("score"),
            xxhash64("text"),
        )
        .count()
    )
    # Rounding to three decimals limits the exact percentile to 1,001 counters per group.
    bin_stats_df = text_counts_df.groupBy("lang", "band").agg(
        percentile("score", 0.25, col("count")), F.count("*")
    )
    quartiles, bin_counts = np.zeros((2, *model.least_scores.shape))
    for lang, length_bin, quartile, count in bin_stats_df.collect():
        selection = model.languages == lang
        quartiles[selection, length_bin], bin_counts[selection, length_bin] = (
            quartile,
            count,
        )
    for selection, counts in zip(quartiles, bin_counts, strict=True):
        selection[:] = _fill_sparse_bins(selection, counts)
    return quartiles


def _fill_sparse_bins(quartiles: np.ndarray, bin_counts: np.ndarray) -> np.ndarray:
    """Impute the quartiles of sparse bins from the nearest bin with enough distinct texts.

    If no bin has enough, use the most populated one. Ties resolve to the bin with shorter texts.
    """
    bins = np.arange(_NUM_LENGTH_BINS)
    reliable_bins = bins[
        (bin_counts >= _MIN_TEXTS_PER_BIN) | (bins == bin_counts.argmax())
    ]
    nearest_bins = reliable_bins[np.abs(bins[:, None] - reliable_bins).argmin(axis=1)]
    # Similarity grows with length, at most as its square root, so scale down for shorter texts.
    return quartiles[nearest_bins] / np.sqrt(2) ** np.maximum(nearest_bins - bins, 0)
