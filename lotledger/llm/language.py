"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits a few centroids per language to cover different scripts or styles. A text is assigned
the language of the centroid with the highest cosine similarity. The prediction is rejected if that
similarity is well below that of the language's training texts of similar length.

Document frequencies and rejection thresholds are computed over all training documents. Only the
clustering uses a bounded sample.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    strings_to_buffers,
    counts_to_offsets,
    counts_to_row_indices,
    row_sums,
    value_counts,
)
from lotledger.llm.samples import sample_by_label
from lotledger.llm.tasks import map_column, slice_batches, text_of
from lotledger.operators.partitions import repartition_if_few_splits

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
# Texts are bucketed by the bit length of their letter count. A bucket with fewer than
# MIN_BUCKET_DOCUMENTS training documents inherits its rejection threshold from shorter buckets.
LENGTH_BUCKETS = 33
MIN_BUCKET_DOCUMENTS = 20

_HASH_MULTIPLIER = 0x9E3779B1
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training parameters for the language identification model.

    Clustering uses at most ``sample_documents`` texts and ``sample_bytes`` bytes, split evenly
    across languages. A text is rejected if its cosine similarity is at most ``slack`` times the
    ``tail`` quantile of the training similarities.
    """

    centroids_per_language: int = 4
    sample_documents: int = 2000
    sample_bytes: int = 16 * 2**20
    iterations: int = 10
    tail: float = 0.05
    slack: float = 0.75
    seed: int = 0


class SparseVectors(NamedTuple):
    """Sparse row vectors. ``sizes`` holds the number of (feature, weight) entries per row."""

    features: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def times(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of every row with every centroid."""
        products = (centroid[self.features] * self.weights for centroid in centroids)
        return np.stack([row_sums(product, self.sizes) for product in products], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose size scales with the number of languages, not documents."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    # Index into ``languages`` for each centroid.
    owners: np.ndarray
    # Cosine similarity rejection thresholds, indexed by language and length bucket.
    least_cosine: np.ndarray

    def compare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum cosine similarity per language, and its length bucket."""
        ngram_counts, letter_counts = count_ngrams(texts)
        cosines = np.zeros((len(texts), max(len(self.languages), 1)))
        if self.languages:
            dot_products = _compute_tfidf(ngram_counts, self.idf).times(self.centroids)
            np.maximum.at(cosines.T, self.owners, dot_products.T.clip(0, 1))
        return cosines, np.frexp(letter_counts)[1]


def fit_language_model(
    docs: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model on the rows that have a language label and at least one letter.

    Input rows are not deduplicated. If no row qualifies, the model has no languages.
    """
    labelled_df = docs.select(
        text_of(lang_col).alias("label"), text_of(text_col).alias("text")
    )
    labelled_df = labelled_df.filter(
        F.isnotnull("label") & F.col("text").rlike(r"\p{L}")
    )
    idf = _compute_idf(labelled_df)
    sample_limits = config.sample_documents, config.sample_bytes
    sample = sample_by_label(labelled_df, *sample_limits, config.seed)

    languages = sorted(sample["label"].unique().to_pylist())
    centroids = []
    for language in languages:
        batches = sample.filter(pc.field("label") == language).to_batches()
        vectors = [
            _compute_tfidf(count_ngrams(batch["text"])[0], idf)
            for batch in slice_batches(batches, "text")
        ]
        centroids.append(
            _fit_spherical_kmeans(
                SparseVectors(*map(np.concatenate, zip(*vectors))), config
            )
        )
    lang_indices = counts_to_row_indices(
        np.array([len(lang_centroids) for lang_centroids in centroids], np.int64)
    )
    centroid_matrix = np.concatenate([np.zeros((0, len(idf)), np.float32), *centroids])
    model = LanguageModel(
        languages,
        idf,
        centroid_matrix,
        lang_indices,
        np.zeros((len(languages) + 1, LENGTH_BUCKETS)),
    )
    return replace(
        model, least_cosine=_compute_cosine_thresholds(labelled_df, model, config)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns plus ``nearest_lang``, ``score``, ``rejected`` and ``language``.

    ``score`` is the cosine similarity between the full text and the nearest centroid, with ties
    broken alphabetically by language. ``language`` is the nearest language, or ``und`` if rejected.

    Texts that are null or have no letters are rejected with a score of 0 and a ``nearest_lang`` of
    ``und``, as are all texts if the model has no languages. Each input row produces one output
    row, and the new columns replace any ``keep`` columns with the same names.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> list:
        cosines, length_buckets = model.compare(texts)
        unknown_idx = len(model.languages)
        nearest_idx = np.where(length_buckets > 0, cosines.argmax(axis=1), unknown_idx)
        scores = cosines.max(axis=1)
        is_rejected = (nearest_idx == unknown_idx) | (
            scores <= model.least_cosine[nearest_idx, length_buckets]
        )
        predicted_idx = np.where(is_rejected, unknown_idx, nearest_idx)
        return [
            labels.take(nearest_idx),
            scores,
            is_rejected,
            labels.take(predicted_idx),
        ]

    added_schema = (
        "nearest_lang string, score double, rejected boolean, language string"
    )
    return map_column(
        docs, text_of(text_col), keep, added_schema, predict_batch, _SLICE_BYTES
    )


def count_ngrams(texts: pa.Array) -> tuple[SparseVectors, np.ndarray]:
    """Return the hashed n-gram counts and the letter count of each text.

    Letters are lowercased, and each run of non-letters is collapsed into one word boundary.
    """
    padded = pc.binary_join_element_wise("", texts.fill_null(""), "", " ")
    codepoints = np.frombuffer(
        str(strings_to_buffers(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    lowercase_map = np.zeros(codepoints.max() + 1, np.uint32)
    for codepoint in np.flatnonzero(np.bincount(codepoints)):
        lowercase_map[codepoint] = (
            ord(chr(codepoint).lower()[0]) if chr(codepoint).isalpha() else 0
        )
    codepoints = lowercase_map[codepoints]
    lengths = pc.utf8_length(padded).to_numpy()
    starts = counts_to_offsets(lengths)[:-1]
    keep_mask = codepoints > 0
    letter_counts = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    keep_mask[1:] |= codepoints[:-1] > 0
    keep_mask[starts] = True
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )[keep_mask]
    codepoints = codepoints[keep_mask]

    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15) + codepoints[offset:] + 1
        hashes *= _HASH_MULTIPLIER
        end_row_keys = row_keys[offset:]
        is_ngram = (
            row_keys[: len(end_row_keys)] == end_row_keys if offset else codepoints > 0
        )
        keys.append((end_row_keys | hashes >> 32 - FEATURE_BITS)[is_ngram])
    keys, counts = value_counts(np.concatenate(keys))
    sizes = np.bincount(keys >> FEATURE_BITS, minlength=len(texts))
    features = (keys % 2**FEATURE_BITS).astype(np.intp)
    return SparseVectors(features, counts.astype(np.float32), sizes), letter_counts


def _compute_tfidf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency scaling."""
    weights = (1 + np.log(counts.weights)) * idf[counts.features]
    weights /= np.repeat(
        np.sqrt(row_sums(weights * weights, counts.sizes)), counts.sizes
    )
    return counts._replace(weights=weights)


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights. Each task emits one count per feature, plus a row count."""
    num_features = 2**FEATURE_BITS

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features + 1, np.int64)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            counts += np.bincount(
                count_ngrams(batch["text"])[0].features, minlength=len(counts)
            )
            counts[num_features] += len(batch)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["feature", "n"]
        )

    counts_df = repartition_if_few_splits(labelled_df.select("text")).mapInArrow(
        count_doc_freqs, "feature bigint, n bigint"
    )
    totals = counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(num_features + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[num_features]) / (1 + doc_freqs[:num_features]))
    ).astype(np.float32)


def _fit_spherical_kmeans(
    vectors: SparseVectors, config: LanguageTrainingConfig
) -> np.ndarray:
    """Fit spherical k-means with round-robin initialization. Empty clusters are dropped."""
    num_features = 2**FEATURE_BITS
    assignments = np.arange(len(vectors.sizes)) % config.centroids_per_language
    for _ in range(max(config.iterations, 1)):
        active_clusters, cluster_ids = np.unique(assignments, return_inverse=True)
        flat_indices = (
            np.repeat(cluster_ids, vectors.sizes) * num_features + vectors.features
        )
        sums = np.bincount(
            flat_indices, vectors.weights, len(active_clusters) * num_features
        ).reshape(-1, num_features)
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments = vectors.times(centroids).argmax(axis=1)
        if np.array_equal(assignments, cluster_ids):
            break
    return centroids


def _compute_cosine_thresholds(
    labelled_df: DataFrame, model: LanguageModel, config: LanguageTrainingConfig
) -> np.ndarray:
    """Compute rejection thresholds from each training text's similarity to its own language."""

    def score_batch(texts: pa.Array) -> list:
        cosines, length_buckets = model.compare(texts)
        # Round to limit the distinct values that the exact percentile holds in memory.
        return [pa.array(list(cosines.round(3))), length_buckets]

    added_schema = "cosines array<double>, length int"
    scored_df = map_column(
        labelled_df, F.col("text"), ["label"], added_schema, score_batch, _SLICE_BYTES
    )
    languages = F.lit(model.languages).cast("array<string>")
    label_idx = (F.array_position(languages, F.col("label")) - 1).cast("int")
    quantiles_df = scored_df.groupBy(label_idx.alias("language"), "length").agg(
        F.percentile(F.get("cosines", label_idx), config.tail).alias("low"),
        F.count("*").alias("n"),
    )
    thresholds = np.zeros_like(model.least_cosine)
    eligible_df = quantiles_df.filter(f"language >= 0 AND n >= {MIN_BUCKET_DOCUMENTS}")
    for lang_idx, length_bucket, quantile, _ in sorted(eligible_df.collect()):
        thresholds[lang_idx, length_bucket:] = quantile * config.slack
    return thresholds
