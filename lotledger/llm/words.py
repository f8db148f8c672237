"""Tokenize text on ASCII whitespace, and hash words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    strings_to_buffers,
    list_sizes,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def extract_words(text: Column) -> Column:
    """Split text into an array of words. Null input yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), list_sizes(word_lists)


class WordSpans(NamedTuple):
    """Byte offsets of the words in a batch of texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def locate_words(texts: pa.Array) -> WordSpans:
    """Find word boundaries without copying the words."""
    data, offsets = strings_to_buffers(texts)
    is_word_byte = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    # True where the bytes on both sides of a position belong to the same word.
    is_mid_word = np.zeros(len(data) + 1, bool)
    is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > is_mid_word[:-1])
    ends = np.flatnonzero(is_word_byte > is_mid_word[1:]) + 1
    return WordSpans(
        data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset through ``len(data)`` as a zero-padded uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Different seeds give independent hashes."""
    blocks = sliding_uint64_view(data)
    lengths = ends - starts
    length_salt, offset_salt = (
        np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64) | 1
    )

    def hash_blocks(
        positions: np.ndarray, remaining: np.ndarray, salt: np.ndarray
    ) -> np.ndarray:
        return splitmix64(
            (blocks[positions] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip")) + salt
        )

    hashes = hash_blocks(starts, lengths, lengths.view(np.uint64) * length_salt)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_blocks(
        starts[span_ids] + offsets,
        lengths[span_ids] - offsets,
        offsets.view(np.uint64) * offset_salt,
    )
    hashes[long_spans] += row_sums(tail_hashes, tail_counts)
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * _HASH_MULTIPLIER
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def find_window_starts(counts: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` words that fits within a single text."""
    return concat_ranges(
        counts_to_offsets(counts)[:-1], np.maximum(counts - width + 1, 0)
    )
