"""Substring deduplication with a count-min sketch as a prefilter.

Most windows of consecutive words are unique, and the sketch excludes them from the exact grouping.
Documents are hash-partitioned into blocks of a few megabytes and processed in three passes:

1. Build a sketch of each block's windows. Sum the sketches cell by cell, and return to each block
   the cells it uses that have a count of at least two.
2. Estimate each window's count as the minimum of its cells. This never underestimates, so every
   duplicate becomes a candidate. Only candidates are grouped exactly, by a 128-bit fingerprint.
3. Remove the confirmed duplicate windows from each block.

A fixed-size sketch would saturate, so its width scales with the corpus size. It is never collected
or broadcast: each shard of cells is merged by a separate task. A block emits each cell at most
twice and each fingerprint once, so even a passage in a third of all documents causes no skew.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lotledger.functions.text import quoted
from lotledger.llm.arrays import (
    to_list_array,
    buffers_to_strings,
    strings_to_buffers,
    counts_to_offsets,
    row_sums,
    find_run_starts,
)
from lotledger.llm.postings import encode_postings, decode_postings
from lotledger.llm.tasks import (
    ROW_BYTES,
    rename_by_position,
    resolve_passthrough_columns,
    id_as_bigint,
    text_of,
)
from lotledger.llm.words import (
    WordSpans,
    hash_windows,
    hash_spans,
    locate_words,
    find_window_starts,
)
from lotledger.operators.partitions import get_parallelism

BLOCK_BYTES = 4 * 2**20
SKETCH_ROWS = 2
# Prose has about one window per six bytes, so each sketch row is about 10% full and the false
# positive rate for unique windows is about 1%.
CELLS_PER_BYTE = 1.5
# One task merges 2 ** SHARD_BITS cells.
SHARD_BITS = 23

RESULT_SCHEMA = """text string, n_words bigint, n_removed bigint,
    removed array<struct<start: int, end: int>>"""

_CELLS_SCHEMA = "shard bigint, block bigint, cells binary"
_CANDIDATES_SCHEMA = "shard bigint, block bigint, places binary, fingerprints binary"
_DUPLICATES_SCHEMA = "block bigint, places binary"
_FINGERPRINT_BYTES = 16


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    keep: Sequence[str] = ("doc_id",),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed, including those
    within one document. Each output row has the ``keep`` columns, the remaining ``text``,
    ``n_words``, ``n_removed`` and the ``removed`` spans as 0-based, end-exclusive word positions.
    These replace ``keep`` columns of the same name. Words are removed with their trailing
    whitespace, and the rest of the text is unchanged.

    Null text stays null and has no words. Ids are used only for partitioning, so they may be null
    or duplicated. Duplicate rows count as repeats of each other's passages. Empty input returns an
    empty result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    text = text_of(text_col)
    n_docs, total_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(text)))
    ).first()
    n_blocks = max(
        math.ceil((total_bytes + n_docs * ROW_BYTES) / BLOCK_BYTES),
        4 * get_parallelism(docs),
    )
    passthrough_cols, schema = resolve_passthrough_columns(docs, keep, RESULT_SCHEMA)
    processor = _BlockProcessor(
        window, math.ceil(total_bytes * CELLS_PER_BYTE) + 2, n_blocks // 4, schema.names
    )

    block_id = F.pmod(F.xxhash64(id_as_bigint(id_col), text), F.lit(n_blocks))
    # All three passes group the same rows by the same key, so Spark shuffles the texts once.
    partitioned_df = rename_by_position(
        docs.select(block_id, text, *passthrough_cols)
    ).repartition("c0")

    def group_by_block() -> GroupedData:
        return partitioned_df.toDF(
            "block", "text", *partitioned_df.columns[2:]
        ).groupBy("block")

    sketches_df = group_by_block().applyInArrow(
        lambda block: processor.sketch(block), _CELLS_SCHEMA
    )
    repeated_cells_df = sketches_df.groupBy("shard").applyInArrow(
        merge_sketches, _CELLS_SCHEMA
    )
    candidates = group_by_block().cogroup(repeated_cells_df.groupBy("block"))
    candidates = candidates.applyInArrow(
        lambda block, cells: processor.suspects(block, cells), _CANDIDATES_SCHEMA
    )
    duplicates_df = candidates.groupBy("shard").applyInArrow(
        group_exactly, _DUPLICATES_SCHEMA
    )
    cogrouped = group_by_block().cogroup(duplicates_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, duplicates: processor.cut(block, duplicates), schema
    )


def deduplicate_substrings(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Apply :func:`remove_duplicate_substrings` to the text, preserving all other columns.

    Rows that lose all their words are dropped. Rows that had no words are kept.
    """
    other_cols = docs.drop(text_col).columns
    renamed_df = rename_by_position(
        docs.select(id_as_bigint(id_col), text_of(text_col), *map(quoted, other_cols))
    )
    deduped_df = remove_duplicate_substrings(
        renamed_df, window, renamed_df.columns[2:], "c0", "c1"
    )
    deduped_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        "text", *renamed_df.columns[2:]
    )
    return deduped_df.toDF(text_col, *other_cols).select(*map(quoted, docs.columns))


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block logic for each pass. A window's position is its first word's index in the block."""

    window: int
    width: int
    exact_shards: int
    result_names: list[str]

    def sketch(self, block: pa.Table) -> pa.Table:
        """Return the block's nonzero sketch cells, listing a cell twice if its count exceeds one."""
        words = locate_words(_sort_block(block)["text"])
        hashes = self._hashes(words, 0)[find_window_starts(words.counts, self.window)]
        cells = np.concatenate(
            [np.sort(self._cells(hashes, row)) for row in range(SKETCH_ROWS)]
        )
        cells = np.delete(cells, np.flatnonzero(cells[2:] == cells[:-2]))
        shards, counts = _run_length_encode(cells >> SHARD_BITS)
        return _build_shard_messages(
            block, shards, cells=encode_postings(cells & (2**SHARD_BITS - 1), counts)
        )

    def suspects(self, block: pa.Table, repeated_cells: pa.Table) -> pa.Table:
        """Return the fingerprints and positions of windows whose estimated count exceeds one."""
        words = locate_words(_sort_block(block)["text"])
        cells, counts = decode_postings(repeated_cells["cells"].combine_chunks())
        cells += np.repeat(repeated_cells["shard"].to_numpy() << SHARD_BITS, counts)
        hashes = self._hashes(words, 0)
        positions = find_window_starts(words.counts, self.window)
        for row in range(SKETCH_ROWS):
            row_cells = pa.array(cells[cells // self.width == row])
            is_candidate = pc.is_in(self._cells(hashes[positions], row), row_cells)
            positions = positions[is_candidate.to_numpy(zero_copy_only=False)]
        fingerprints = np.stack(
            [hashes[positions], self._hashes(words, 1)[positions]], axis=1
        )

        codes = _factorize_fingerprints(fingerprints)
        first_indices = find_run_starts(np.maximum.accumulate(codes))
        shard_ids = (fingerprints[first_indices, 1] % self.exact_shards).astype(
            np.int64
        )
        order = np.argsort(shard_ids, kind="stable")
        emit_indices, (shards, counts) = first_indices[order], _run_length_encode(
            shard_ids[order]
        )
        offsets = counts_to_offsets(counts) * _FINGERPRINT_BYTES
        # Duplicates within the block are already confirmed, so emit them without fingerprints.
        local_duplicates = positions[np.bincount(codes)[codes] > 1]
        return _build_shard_messages(
            block,
            np.append(shards, block["block"][0].as_py() % self.exact_shards),
            places=encode_postings(
                np.append(positions[emit_indices], local_duplicates),
                np.append(counts, len(local_duplicates)),
            ),
            fingerprints=buffers_to_strings(
                fingerprints[emit_indices], np.append(offsets, offsets[-1]), "binary"
            ),
        )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows from the block's rows."""
        batch = _sort_block(block)
        words = locate_words(batch["text"])
        word_offsets = counts_to_offsets(words.counts)
        positions = np.sort(decode_postings(duplicates["places"].combine_chunks())[0])
        doc_indices = np.searchsorted(word_offsets, positions, "right") - 1
        # Merge overlapping or adjacent windows in the same document into one span.
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (np.diff(positions) > self.window) | (
            np.diff(doc_indices) > 0
        )
        starts = positions[is_boundary[:-1]]
        ends = positions[is_boundary[1:]] + self.window
        doc_indices = doc_indices[is_boundary[1:]]
        span_counts = np.bincount(doc_indices, minlength=len(batch))

        relative_bounds = [
            (bound - word_offsets[doc_indices]).astype(np.int32)
            for bound in (starts, ends)
        ]
        deduped_texts = _remove_spans(words, starts, ends, span_counts)
        results = [
            pc.if_else(batch["text"].is_valid(), deduped_texts, None),
            words.counts,
            row_sums(ends - starts, span_counts),
            to_list_array(
                pa.StructArray.from_arrays(relative_bounds, ["start", "end"]),
                span_counts,
            ),
        ]
        return pa.table([*batch.columns[2:], *results], self.result_names)

    def _hashes(self, words: WordSpans, seed: int) -> np.ndarray:
        """Hash the window at every position. Seeds 0 and 1 give the two fingerprint halves."""
        return hash_windows(
            hash_spans(words.data, words.starts, words.ends, seed), self.window
        )

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        """Map window hashes to cells in one sketch row, as row-major indices into the sketch."""
        multiplier = np.random.default_rng(row).integers(2**64, dtype=np.uint64) | 1
        return (hashes * multiplier // (2**64 // self.width + 1)).view(
            np.int64
        ) + row * self.width


def merge_sketches(parts: pa.Table) -> pa.Table:
    """Sum one shard of all sketches and return each block's cells with a total of at least two."""
    cells, counts = decode_postings(parts["cells"].combine_chunks())
    cell_totals = np.zeros(cells.max() + 1, np.uint32)
    np.add.at(cell_totals, cells, np.uint32(1))
    return _build_replies(
        parts.select(["shard", "block"]), "cells", cells, counts, cell_totals[cells] > 1
    )


def group_exactly(suspects: pa.Table) -> pa.Table:
    """Count one shard of fingerprints and return each block's duplicate window positions."""
    positions, counts = decode_postings(suspects["places"].combine_chunks())
    fingerprints, offsets = strings_to_buffers(
        suspects["fingerprints"].combine_chunks()
    )
    codes = _factorize_fingerprints(fingerprints)
    is_duplicate = np.repeat(np.diff(offsets) == 0, counts)
    is_duplicate[~is_duplicate] = np.bincount(codes)[codes] > 1
    return _build_replies(
        suspects.select(["block"]), "places", positions, counts, is_duplicate
    )


def _sort_block(block: pa.Table) -> pa.RecordBatch:
    """Sort the block by text so that word positions do not depend on shuffle order."""
    return block.sort_by("text").combine_chunks().to_batches()[0]


def _factorize_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Dictionary-encode fingerprints as integer codes, assigned in order of first occurrence."""
    count = fingerprints.nbytes // _FINGERPRINT_BYTES
    buffers = [None, pa.py_buffer(fingerprints)]
    values = pa.Array.from_buffers(pa.binary(_FINGERPRINT_BYTES), count, buffers)
    return values.dictionary_encode().indices.to_numpy()


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def _build_shard_messages(
    block: pa.Table, shards: np.ndarray, **payload: pa.Array
) -> pa.Table:
    block_ids = pa.repeat(block["block"][0], len(shards))
    return pa.table({"shard": shards, "block": block_ids, **payload})


def _build_replies(
    keys: pa.Table, name: str, values: np.ndarray, counts: np.ndarray, mask: np.ndarray
) -> pa.Table:
    """Append the values selected by ``mask`` as a postings column, dropping rows with none."""
    counts = np.diff(counts_to_offsets(mask)[counts_to_offsets(counts)])
    return keys.append_column(name, encode_postings(values[mask], counts)).filter(
        counts > 0
    )


def _remove_spans(
    words: WordSpans, starts: np.ndarray, ends: np.ndarray, span_counts: np.ndarray
) -> pa.Array:
    """Remove word spans from the texts. ``span_counts`` gives the number of spans per text."""
    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(
        next_word_starts, np.repeat(words.text_offsets[1:], span_counts)
    )
    boundaries = np.stack([byte_starts, byte_ends], axis=1).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    cumulative_removed = counts_to_offsets(
        row_sums(byte_ends - byte_starts, span_counts)
    )
    return buffers_to_strings(
        words.data[keep_mask], words.text_offsets - cumulative_removed
    )
