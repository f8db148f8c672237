"""Near-duplicate document detection with circulant MinHash (C-MinHash; Li and Li, 2022).

An initial permutation randomizes a document's shingle positions in the hash universe. A second
permutation, circularly shifted by k, gives the k-th signature value. Documents that match on an
entire LSH band share a bucket, and are linked only after verifying the exact Jaccard similarity
of their full shingle sets.

Buckets are never truncated or exploded into all pairs:

1. Exact duplicates are reduced to one representative.
2. Each bucket member is compared with the member that has the smallest id. This resolves clusters
   of near duplicates in linear time.
3. A bucket may still be oversized, e.g. when many pages share a template. Members with too much
   unique text to reach the threshold are pruned, and the rest are compared with the member that
   has the least.
4. If a bucket still spans several components, members outside the largest (the probes) are
   compared with all its members, in tiles of bounded size.

The result is exactly the connected components of all similar pairs that share a bucket.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    to_list_array,
    strings_to_buffers,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    find_run_starts,
    splitmix64,
    value_counts,
)
from lotledger.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
)
from lotledger.llm.joins import join_materialized
from lotledger.llm.tasks import (
    rename_by_position,
    id_as_bigint,
    map_column,
    map_groups,
    cache_per_worker,
    text_of,
)
from lotledger.llm.tiles import TILE_KEYS, deal_tiles, build_tile_grid
from lotledger.llm.words import (
    hash_windows,
    hash_spans,
    locate_words,
    split_words,
    find_window_starts,
)
from lotledger.sources.folders import materialize

UNIVERSE_BITS = 22
# Approximate number of shingles per tile side. Each document counts as at least 1/256 of this.
TILE_SHINGLES = 2**18
# Pruning a bucket is worth the cost once its probes span more than this many rows of tiles.
CROWDED_ROWS = 2

_SHINGLE_BATCH_SIZE = 1024
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and recall settings for near-duplicate detection.

    Two documents are similar if the Jaccard similarity of their sets of ``shingle_words``
    consecutive words is at least ``threshold``. Each LSH band has ``band_rows`` signature values.
    The number of bands is chosen so that a pair exactly at the threshold has a false negative
    probability of at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if self.shingle_words < 1 or self.band_rows < 1:
            raise ValueError("shingle_words and band_rows must be at least 1")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


class CirculantMinHash:
    """Computes C-MinHash signatures from two seeded permutations."""

    def __init__(self, num_hashes: int, seed: int, universe_bits: int = UNIVERSE_BITS):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(np.arange(2**universe_bits, dtype=np.uint32))
        self.circle = rng.permutation(np.arange(2**universe_bits, dtype=np.uint32))
        # Row i of ``shifts`` is a view of the second permutation's value at i under every shift.
        self.circle = np.concatenate([self.circle, self.circle[: num_hashes - 1]])
        self.shifts = sliding_window_view(self.circle, num_hashes)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty set of shingle hashes."""
        positions = self.scatter[shingles & (len(self.scatter) - 1)]
        starts = range(0, len(positions), _SHINGLE_BATCH_SIZE)
        batch_mins = [
            self.shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0)
            for start in starts
        ]
        return np.min(batch_mins, axis=0)


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Matching ignores ASCII case. A text shorter than one shingle is treated as a single shingle.
    Null or blank texts have no shingles and never match. ``component_id`` is the smallest id in
    the connected component, and that document is marked ``kept``.

    Rows with a null id never match and are always kept. Duplicate rows get identical results.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        id_as_bigint(id_col).alias("id"), text_of(text_col).alias("text")
    )
    components = _assign_components(
        texts, _compute_signatures(texts, similarity), similarity
    )
    return components.selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated to one row.
    """
    texts = docs.select(
        id_as_bigint(id_col).alias("id"), text_of(text_col).alias("text")
    )
    signatures_df = _compute_signatures(texts, similarity)
    duplicates_df = _assign_components(texts, signatures_df, similarity).filter(
        "id != component_id"
    )
    df = rename_by_position(docs.select(id_as_bigint(id_col), text_of(text_col), "*"))
    df = join_materialized(
        df, materialize(duplicates_df.selectExpr("id AS c0")), ["c0"], "left_anti"
    )
    if not signatures_df.groupBy("id", "digest").count().filter("count > 1").isEmpty():
        df = df.withColumn("c1", F.sha2("c1", 256)).dropDuplicates(["c0", "c1"])
    return df.drop("c0", "c1").toDF(*docs.columns)


def _compute_signatures(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Compute ``(id, digest, n_shingles, buckets)`` in the only pass that hashes every text."""
    num_hashes = similarity.bands * similarity.band_rows
    get_hasher = cache_per_worker(
        texts.sparkSession, CirculantMinHash, num_hashes, similarity.seed
    )

    def minhash_batch(batch: pa.Array) -> list:
        lowercased = pc.ascii_lower(batch)
        shingle_sets, sizes = _hash_shingles(lowercased, similarity)
        signatures = np.zeros((len(batch), num_hashes), np.uint64)
        for row in np.flatnonzero(sizes):
            signatures[row] = get_hasher().signature(shingle_sets[row])
        buckets = np.arange(similarity.bands, dtype=np.uint64) << 32
        for band_row in range(similarity.band_rows):
            buckets = splitmix64(
                buckets + signatures[:, band_row :: similarity.band_rows]
            )
        return [
            _compute_digests(lowercased),
            sizes,
            pa.array(list(buckets.view(np.int64))),
        ]

    added_schema = "digest binary, n_shingles bigint, buckets array<bigint>"
    return materialize(
        map_column(texts, F.col("text"), ["id"], added_schema, minhash_batch)
    )


def _hash_shingles(
    lowercased: pa.Array, similarity: MinHashConfig
) -> tuple[list, np.ndarray]:
    """Return each text's distinct shingle hashes and their count."""
    words = locate_words(lowercased)
    width = similarity.shingle_words
    word_hashes = hash_spans(words.data, words.starts, words.ends, similarity.seed)
    padded, counts = _pad_short_texts(word_hashes, words.counts, width)
    shingles = hash_windows(padded, width)
    spans = zip(
        counts_to_offsets(counts).tolist(), np.maximum(counts - width + 1, 0).tolist()
    )
    sorted_shingles = (
        np.sort(shingles[start : start + count]) for start, count in spans
    )
    shingle_sets = [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]
    return shingle_sets, np.array([len(hashes) for hashes in shingle_sets], np.int64)


def _assign_components(
    texts: DataFrame, signatures_df: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return ``(id, n_shingles, component_id)`` for every row of ``signatures_df``."""
    valid_df = signatures_df.filter("id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = valid_df.groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    exact_duplicates = materialize(exact_duplicates.filter("copies > 1").drop("copies"))
    representatives = join_materialized(
        valid_df, exact_duplicates, ["digest"], "left"
    ).filter("first IS NULL OR first = id")
    bucket_entries = representatives.select(
        "id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    components = _find_bucket_components(bucket_entries, texts, similarity)

    df = join_materialized(
        signatures_df.drop("buckets"), exact_duplicates, ["digest"], "left"
    )
    df = df.withColumn("first", F.expr("IF(first < id, first, id)"))
    df = join_materialized(
        df, components.withColumnRenamed("id", "first"), ["first"], "left"
    )
    return df.select(
        "id", "n_shingles", F.coalesce("parent", "first").alias("component_id")
    )


def _find_bucket_components(
    bucket_entries: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Find the connected components of all similar pairs that share an LSH bucket."""
    shared_buckets = bucket_entries.groupBy("bucket").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    shared_buckets = materialize(shared_buckets.filter("size > 1").drop("size"))
    members = materialize(join_materialized(bucket_entries, shared_buckets, ["bucket"]))
    candidate_ids = materialize(members.select("id").distinct())
    texts = materialize(
        join_materialized(texts, candidate_ids, ["id"], "left_semi").distinct()
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        tiles = deal_tiles(groups.join(texts, "id"), _build_shingle_tile_grid(groups))
        return map_groups(
            tiles,
            TILE_KEYS,
            EDGE_SCHEMA,
            partial(_find_tile_edges, similarity=similarity),
        )

    single_probe_groups = members.selectExpr(
        "first AS group", "id", "n_shingles", "id = first AS is_probe"
    )
    components = connected_components(
        find_edges(materialize(single_probe_groups.distinct()))
    )
    unresolved_df = _find_unresolved_members(members.filter("id != first"), components)
    if unresolved_df.isEmpty():
        return components

    oversized_groups = (
        _build_shingle_tile_grid(unresolved_df)
        .filter(f"probe_parts > {CROWDED_ROWS}")
        .select("group")
    )
    if not oversized_groups.isEmpty():
        single_probe_groups = _prune_candidates(
            join_materialized(unresolved_df, oversized_groups, ["group"]),
            texts,
            components,
            similarity,
        )
        components = connected_components(
            components.union(find_edges(single_probe_groups))
        )
        non_probes = single_probe_groups.filter("NOT is_probe").selectExpr(
            "group AS bucket", "id", "n_shingles"
        )
        small_group_members = join_materialized(
            unresolved_df, oversized_groups, ["group"], "left_anti"
        )
        unresolved_df = small_group_members.union(
            _find_unresolved_members(non_probes, components)
        )
    return connected_components(components.union(find_edges(unresolved_df)))


def _build_shingle_tile_grid(groups: DataFrame) -> DataFrame:
    weight = F.greatest("n_shingles", F.lit(TILE_SHINGLES // 256))
    return build_tile_grid(groups, weight, TILE_SHINGLES)


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets. Those outside the largest component are probes."""
    members = join_materialized(members, components, ["id"], "left")
    members = members.withColumn("parent", F.coalesce("parent", "id"))
    bucket_components = members.groupBy("bucket", "parent").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("group")
    )
    # Buckets with identical members get the same group key, so they are compared only once.
    buckets = bucket_components.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.max(F.struct("size", "parent"))["parent"].alias("largest"),
        F.bit_xor("group").alias("group"),
    )
    unresolved_df = join_materialized(
        members, materialize(buckets.filter("parts > 1").drop("parts")), ["bucket"]
    )
    unresolved_df = unresolved_df.selectExpr(
        "group", "id", "n_shingles", "parent != largest AS is_probe"
    )
    return materialize(unresolved_df.distinct())


def _prune_candidates(
    members: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    similarity: MinHashConfig,
) -> DataFrame:
    """Keep only the members that could still connect two components.

    The overlap of two documents in different components is bounded by each one's shared shingle
    count. To reach a threshold t, the overlap must be at least t times the size of either document
    and t / (1 + t) times their combined size. A document's ``slack`` measures how far its shared
    count exceeds its own part of that bound, so the slacks of a similar pair sum to at least zero.
    The member with the highest slack becomes its group's probe.
    """
    numerator, denominator = similarity.ratio
    texts = join_materialized(
        texts, materialize(members.select("id").distinct()), ["id"], "left_semi"
    )
    shared_counts = _count_shared_shingles(texts, components, similarity)
    slack = F.col("shared") * (numerator + denominator) - F.col("size") * (
        2 * numerator
    )
    slack_by_id = shared_counts.filter(
        f"shared * {denominator} >= size * {numerator}"
    ).groupBy("id")
    slack_by_id = materialize(slack_by_id.agg(F.max(slack).alias("slack")))
    members = materialize(join_materialized(members, slack_by_id, ["id"]))
    probes = members.groupBy("group").agg(F.max(F.struct("slack", "id")).alias("best"))
    probes = materialize(
        probes.selectExpr("group", "best.slack AS most", "best.id AS probe")
    )
    candidates = join_materialized(members, probes, ["group"]).filter(
        "slack + most >= 0"
    )
    return materialize(
        candidates.selectExpr("group", "id", "n_shingles", "id = probe AS is_probe")
    )


def _count_shared_shingles(
    texts: DataFrame, components: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return ``(id, size, shared)``: each text's shingle count and how many occur in other components.

    Texts with no shared shingles are omitted.
    """

    def hash_batch(batch: pa.Array) -> list:
        shingle_sets, sizes = _hash_shingles(pc.ascii_lower(batch), similarity)
        return [
            sizes,
            to_list_array(np.concatenate(shingle_sets).view(np.int64), sizes),
        ]

    texts = join_materialized(texts, components, ["id"], "left").withColumn(
        "parent", F.ifnull("parent", "id")
    )
    added_schema = "size bigint, shingles array<bigint>"
    shingle_sets_df = materialize(
        map_column(texts, F.col("text"), ["id", "parent"], added_schema, hash_batch)
    )
    shingles = shingle_sets_df.selectExpr(
        "id", "parent", "size", "explode(shingles) AS shingle"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("parent") != F.max("parent")).alias("is_shared")
    )
    shared_shingles = materialize(shingle_flags.filter("is_shared").select("shingle"))
    matched_df = join_materialized(shingles, shared_shingles, ["shingle"], "left_semi")
    return matched_df.groupBy("id", "size").agg(F.count("*").alias("shared"))


def _find_tile_edges(
    tile: pa.RecordBatch, similarity: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return spanning edges for a tile's similar pairs, comparing shingles by words, not hashes."""
    shingle_ids, row_indices = _index_shingles(tile["text"], similarity.shingle_words)
    is_probe = tile["as_probe"].to_numpy(zero_copy_only=False)
    sizes = np.bincount(row_indices, minlength=len(tile))
    overlaps = _count_overlaps(shingle_ids, row_indices, is_probe)
    union_sizes = sizes[is_probe, None] + sizes - overlaps
    numerator, denominator = similarity.ratio
    is_similar = (overlaps * denominator >= union_sizes * numerator) & (overlaps > 0)
    probe_indices, target_indices = np.nonzero(is_similar)
    ids = tile["id"].to_numpy()
    return build_spanning_edges(ids[is_probe][probe_indices], ids[target_indices])


def _index_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(shingle_ids, row_indices)`` for each text's distinct shingles. Ids start at 0."""
    words, counts = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    padded, counts = _pad_short_texts(
        encoded.indices.to_numpy().astype(np.int64) + 1, counts, width
    )
    starts = find_window_starts(counts, width)
    base = len(encoded.dictionary) + 1
    shingle_ids = np.zeros(len(starts), np.int64)
    id_limit = 1
    for offset in range(width):
        shingle_ids = shingle_ids * base + padded[starts + offset]
        id_limit = id_limit * base
        if offset == width - 1 or id_limit * base >= 2**63:
            encoded = pa.array(shingle_ids).dictionary_encode()
            shingle_ids = encoded.indices.to_numpy().astype(np.int64)
            id_limit = len(encoded.dictionary)
    distinct_keys, _ = value_counts(
        shingle_ids * len(texts) + counts_to_row_indices(counts)[starts]
    )
    return np.divmod(distinct_keys, len(texts))


def _count_overlaps(
    shingle_ids: np.ndarray, row_indices: np.ndarray, is_probe: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe shares with every other row, using binary matrix products."""
    is_relevant = (np.bincount(shingle_ids) > 1) & (
        np.bincount(shingle_ids, is_probe[row_indices]) > 0
    )
    keep_mask = is_relevant[shingle_ids]
    col_indices = (np.cumsum(is_relevant) - 1)[shingle_ids[keep_mask]]
    row_indices = row_indices[keep_mask]
    num_cols = int(is_relevant.sum())
    block_size = max(_MATRIX_CELLS // len(is_probe), 1)
    overlaps = np.zeros((is_probe.sum(), len(is_probe)), np.int64)
    for start in range(0, num_cols, block_size):
        block = slice(*np.searchsorted(col_indices, [start, start + block_size]))
        incidence = np.zeros(
            (len(is_probe), min(block_size, num_cols - start)), np.float32
        )
        incidence[row_indices[block], col_indices[block] - start] = 1
        overlaps += (incidence[is_probe] @ incidence.T).astype(np.int64)
    return overlaps


def _pad_short_texts(
    words: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad non-empty texts shorter than ``width`` words so that each yields one shingle."""
    padded_counts = np.where(counts > 0, np.maximum(counts, width), 0)
    if np.array_equal(padded_counts, counts):
        return words, counts
    padded = np.zeros(padded_counts.sum(), words.dtype)
    padded[concat_ranges(counts_to_offsets(padded_counts)[:-1], counts)] = words
    return padded, padded_counts


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = strings_to_buffers(texts)
    return pa.array(
        [hashlib.sha256(text).digest()[:16] for text in np.split(data, offsets[1:-1])]
    )
