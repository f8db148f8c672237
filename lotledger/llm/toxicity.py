"""Toxicity scoring using a bidirectional GRU with attention over word and character features.

Each word's embedding is concatenated with the pooled embeddings of its character n-grams, so the
model generalizes to unseen spellings of known insults. It scores overlapping windows of words and
takes the maximum per document, so one toxic passage flags a long text regardless of its position.

Labels are document-level, so training uses each document's highest-scoring window. Training runs on
a bounded sample; scoring runs on the executors, over every window of every text, without a shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import quoted
from lotledger.llm.arrays import (
    strings_to_buffers,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    value_counts,
)
from lotledger.llm.gru import Adam, Weights, backward, forward, init_weights, sigmoid
from lotledger.llm.samples import sample_by_lowest_hash, sample_by_label
from lotledger.llm.tasks import id_as_bigint, map_column, slice_batches, text_of
from lotledger.llm.words import sliding_uint64_view, hash_spans, split_words
from lotledger.session import create_local_df
from lotledger.sources.folders import materialize

# Words and n-grams are each hashed into 2**SLOT_BITS embedding slots.
SLOT_BITS = 18
NGRAM_BYTES = 4

_HASH_MULTIPLIER = 0x9E3779B1
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Model architecture and training hyperparameters.

    The training sample is capped at ``sample_documents`` untruncated texts and ``sample_bytes``,
    split evenly between the classes. ``window`` and ``stride`` are measured in words.

    ``unexplained`` models label noise: the probability that a text is labelled toxic regardless of
    its content. The loss down-weights such texts so their harmless words aren't learned as toxic.
    """

    sample_documents: int = 6000
    sample_bytes: int = 24 * 2**20
    window: int = 24
    stride: int = 16
    embedding_size: int = 4
    units: int = 8
    steps: int = 200
    batch_documents: int = 16
    learning_rate: float = 0.02
    embedding_rate: float = 1.0
    unexplained: float = 0.3
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must be from 1 to window, or words would go unread"
            )


class TextFeatures(NamedTuple):
    """Hashed word and n-gram features for a batch of texts, stored once per distinct word."""

    word_slots: np.ndarray
    ngram_slots: np.ndarray
    ngram_counts: np.ndarray
    # The distinct-word index at each position, and the number of words in each text.
    words: np.ndarray
    word_counts: np.ndarray

    def ngrams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened n-gram slots of the given words and the n-gram count per word."""
        counts = self.ngram_counts[word_ids]
        return (
            self.ngram_slots[
                concat_ranges(counts_to_offsets(self.ngram_counts)[word_ids], counts)
            ],
            counts,
        )

    def embed(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the input vector of each distinct word, followed by a zero vector for padding."""
        ngram_sums = row_sums(
            embeddings[1].take(self.ngram_slots, 0), self.ngram_counts
        )
        parts = [
            embeddings[0].take(self.word_slots, 0),
            ngram_sums * _pooling_weights(self.ngram_counts),
        ]
        return np.pad(np.hstack(parts), [(0, 1), (0, 0)])

    def windows(self, width: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return time-major windows of word ids, padded with -1, and the window count per text."""
        lengths = self.word_counts
        window_counts = np.where(
            lengths > 0, 1 + -(-np.maximum(lengths - width, 0) // stride), 0
        )
        offsets = counts_to_offsets(lengths)
        starts = np.repeat(offsets[:-1], window_counts) + stride * concat_ranges(
            0, window_counts
        )
        positions = starts + np.arange(width)[:, None]
        in_bounds = positions < np.repeat(offsets[1:], window_counts)
        return (
            np.where(in_bounds, self.words.take(positions, mode="clip"), -1),
            window_counts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model with a fixed size of a few megabytes."""

    # One embedding table for words and one for n-grams.
    embeddings: np.ndarray
    weights: Weights
    window: int
    stride: int

    def worst_windows(
        self, vectors: np.ndarray, windows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and logit of the highest-scoring window for each text with windows."""
        logits = np.empty(windows.shape[1])
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch_slice] = forward(
                self.weights, vectors.take(windows[:, batch_slice], 0)
            )
        top_indices = np.lexsort([-logits, counts_to_row_indices(counts)])[
            counts_to_offsets(counts)[:-1][counts > 0]
        ]
        return top_indices, logits[top_indices]


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels_df``, deduplicated by text.

    Labels are sampled before the join to avoid shuffling the corpus. Rows with a null id or no
    words are dropped. If the sample has fewer than two classes, every non-blank text gets the same
    score: close to 1 if only the toxic class is present, and close to 0 otherwise.
    """
    join_key = id_as_bigint(id_col).alias("id")
    label = F.col(quoted(label_col)).try_cast("int").alias("label")
    valid_labels_df = labels_df.select(join_key, label).filter(
        "id IS NOT NULL AND label IN (0, 1)"
    )
    valid_labels_df = valid_labels_df.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "id")
    )
    sampled_labels = sample_by_lowest_hash(valid_labels_df, config.sample_documents)
    sampled_df = F.broadcast(
        create_local_df(
            docs_df.sparkSession, sampled_labels, "id bigint, label int, draw bigint"
        )
    )
    labelled_df = materialize(
        docs_df.select(join_key, text_of(text_col).alias("text")).join(sampled_df, "id")
    )
    sample_limits = config.sample_documents, config.sample_bytes
    return train(sample_by_label(labelled_df, *sample_limits, config.seed), config)


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns plus ``score`` (0 to 1), ``n_windows`` and ``worst_word``.

    ``worst_word`` is the zero-based position of the first word of the highest-scoring window. Null
    or blank text has no windows, a score of 0 and a null ``worst_word``. There is one output row
    per input row, and the new columns replace any ``keep`` columns with the same names.
    """

    def score_batch(texts: pa.Array) -> list:
        features = featurize_texts(texts)
        windows, counts = features.windows(model.window, model.stride)
        top_indices, logits = model.worst_windows(
            features.embed(model.embeddings), windows, counts
        )
        scores = np.zeros(len(texts))
        window_indices = np.zeros(len(texts), np.int64)
        scores[counts > 0], window_indices[counts > 0] = (
            sigmoid(logits),
            concat_ranges(0, counts)[top_indices],
        )
        return [
            scores,
            counts,
            pa.array(window_indices * model.stride, mask=counts == 0),
        ]

    score_schema = "score double, n_windows bigint, worst_word bigint"
    return map_column(docs_df, text_of(text_col), keep, score_schema, score_batch)


def featurize_texts(texts: pa.Array) -> TextFeatures:
    """Extract hashed word and n-gram features, ignoring case and surrounding punctuation."""
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    normalised = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), string.punctuation)
    data, offsets = strings_to_buffers(
        pc.binary_join_element_wise("", normalised, "", " ")
    )
    word_slots = hash_spans(data, offsets[:-1], offsets[1:], 0) >> 64 - SLOT_BITS
    ngram_counts = np.maximum(np.diff(offsets) - NGRAM_BYTES + 1, 0)
    ngrams = sliding_uint64_view(data)[
        concat_ranges(offsets[:-1], ngram_counts)
    ].astype(f"u{NGRAM_BYTES}")
    ngram_slots = ngrams * _HASH_MULTIPLIER >> 32 - SLOT_BITS
    slots = word_slots.astype(np.intp), ngram_slots.astype(np.intp)
    return TextFeatures(*slots, ngram_counts, encoded.indices.to_numpy(), word_counts)


def train(sample: pa.Table, config: ToxicityTrainingConfig) -> ToxicityModel:
    """Train the model on ``(label, text)`` rows using class-balanced mini-batches."""
    rng = np.random.default_rng(config.seed)
    sample = sample.filter(pc.not_equal(pc.ascii_trim_whitespace(sample["text"]), ""))
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    embeddings = np.zeros((2, 2**SLOT_BITS, config.embedding_size), np.float32)
    weights = init_weights(2 * config.embedding_size, config.units, rng)
    model = ToxicityModel(embeddings, weights, config.window, config.stride)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        weights["offset"] += math.log(1000) * (1 if len(class_indices[1]) else -1)
        return model

    # Warm-start the embeddings with count-based evidence and make the initial score increase with
    # it, so the top windows are informative from the first step. A leave-one-out correction avoids
    # target leakage, since unseen texts don't contribute to the counts either.
    doc_freqs = _count_document_frequencies(sample)
    embeddings[:, :, 0] = _compute_toxicity_evidence(doc_freqs)
    evidence_weights = weights["input"][..., :: config.embedding_size]
    for param in (evidence_weights, weights["attention"], weights["output"]):
        np.abs(param, out=param)
    loo_corrections = [
        _compute_toxicity_evidence(doc_freqs)
        - _compute_toxicity_evidence(doc_freqs, label)
        for label in (0, 1)
    ]

    def sample_top_windows(label: int) -> tuple[TextFeatures, np.ndarray, np.ndarray]:
        batch_indices = rng.choice(class_indices[label], config.batch_documents // 2)
        features = featurize_texts(texts.take(batch_indices))
        vectors = features.embed(embeddings)
        vectors[:, :: config.embedding_size] -= features.embed(
            loo_corrections[label][:, :, None]
        )
        windows, counts = features.windows(config.window, config.stride)
        windows = windows[:, model.worst_windows(vectors, windows, counts)[0]]
        return features, windows, vectors[windows]

    optimizer = Adam(weights)
    targets = np.repeat([0, 1], config.batch_documents // 2)
    for step in range(config.steps):
        class_features, windows, inputs = zip(*map(sample_top_windows, (0, 1)))
        tape, lr_decay = [], 1 - step / config.steps
        scores = sigmoid(forward(weights, np.concatenate(inputs, axis=1), tape))
        signal_probs = (1 - config.unexplained) * scores
        sample_weights = np.where(
            targets, signal_probs / (signal_probs + config.unexplained), 1
        )
        d_logits = sample_weights * (scores - targets) / len(targets)
        gradients, d_inputs = backward(weights, tape, d_logits.astype(np.float32))
        optimizer.step(gradients, config.learning_rate * lr_decay)
        updates = np.split(-config.embedding_rate * lr_decay * d_inputs, 2, axis=1)
        for features, word_ids, update in zip(class_features, windows, updates):
            _update_embeddings(
                embeddings, features, word_ids[word_ids >= 0], update[word_ids >= 0]
            )
    return model


def _update_embeddings(
    embeddings: np.ndarray,
    features: TextFeatures,
    word_ids: np.ndarray,
    updates: np.ndarray,
) -> None:
    word_updates, ngram_updates = np.hsplit(updates, 2)
    slots, counts = features.ngrams_of(word_ids)
    np.add.at(embeddings[0], features.word_slots[word_ids], word_updates)
    np.add.at(
        embeddings[1],
        slots,
        np.repeat(ngram_updates * _pooling_weights(counts), counts, axis=0),
    )


def _count_document_frequencies(sample: pa.Table) -> np.ndarray:
    """Count the documents containing each word slot and n-gram slot, by label."""
    doc_freqs = np.zeros((2, 2, 2**SLOT_BITS))
    for batch in slice_batches(sample.to_batches(), "text"):
        features = featurize_texts(batch["text"])
        labels = batch["label"].to_numpy()
        doc_word_pairs, _ = value_counts(
            counts_to_row_indices(features.word_counts) << 32 | features.words
        )
        doc_indices = doc_word_pairs >> 32
        word_ids = doc_word_pairs % 2**32
        ngram_slots, counts = features.ngrams_of(word_ids)
        occurrences = [
            (doc_indices, features.word_slots[word_ids]),
            (np.repeat(doc_indices, counts), ngram_slots),
        ]
        for table, (row_indices, slots) in zip(doc_freqs, occurrences):
            doc_slot_pairs, _ = value_counts(row_indices << SLOT_BITS | slots)
            bins = (
                labels[doc_slot_pairs >> SLOT_BITS].astype(np.intp) << SLOT_BITS
                | doc_slot_pairs % 2**SLOT_BITS
            )
            table += np.bincount(bins, minlength=table.size).reshape(table.shape)
    return doc_freqs


def _compute_toxicity_evidence(
    doc_freqs: np.ndarray, held_out_label: int | None = None
) -> np.ndarray:
    """Score each slot's association with toxicity, optionally holding out one text of a label."""
    base_rate = (doc_freqs[:, 1].sum(axis=1, keepdims=True) + 1) / (
        doc_freqs.sum(axis=(1, 2))[:, None] + 2
    )
    n_clean, n_toxic = (
        np.maximum(doc_freqs[:, label] - (label == held_out_label), 0)
        for label in (0, 1)
    )
    # Use the lower bound of a wide Wilson interval on the toxic rate to discount rare features.
    n_total, z_score = n_clean + n_toxic, 3.0
    margin = z_score * np.sqrt(
        n_toxic * n_clean / np.maximum(n_total, 1) + z_score**2 / 4
    )
    lower_bound = (n_toxic + z_score**2 / 2 - margin) / (n_total + z_score**2)
    return (4 * np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)).astype(
        np.float32
    )


def _pooling_weights(ngram_counts: np.ndarray) -> np.ndarray:
    return (np.maximum(ngram_counts, 1) ** -0.5).astype(np.float32)[:, None]
