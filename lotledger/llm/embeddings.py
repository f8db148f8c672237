"""Near-duplicate vector detection using random projections and multi-pass sorted neighborhoods.

Each pass concatenates the signs of random projections into a sort key, sorts by it, and compares
each vector with a window of its predecessors. Similar vectors tend to share a long key prefix.
Pairs that meet the threshold in any pass are merged into connected components.

The passes do not shuffle full vectors. Windows are compared using 32-byte sketches, which prune
dissimilar pairs. Only the remaining candidate sets are joined to their vectors for exact cosine
similarity, and a set found by multiple passes is verified once.

A large cluster of near duplicates doesn't fit in one window, but is still connected transitively.
Each vector's neighbors are therefore counted exactly within its component, without enumerating
pairs: vectors within half the threshold angle of the centroid are all mutual neighbors, so only the
others need comparisons, in tiles of bounded size. Identical vectors are deduplicated up front.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import is_finite
from lotledger.functions.text import quoted
from lotledger.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    list_sizes,
    splitmix64,
)
from lotledger.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
    union_find,
)
from lotledger.llm.joins import join_materialized
from lotledger.llm.tasks import id_as_bigint, map_groups
from lotledger.llm.tiles import TILE_KEYS, deal_tiles, build_tile_grid
from lotledger.operators.numbering import with_sorted_row_numbers
from lotledger.sources.folders import materialize

KEY_BITS = 64
SKETCH_BITS = 256
# Number of consecutive windows that a task compares at once.
WINDOWS_PER_BLOCK = 8
TILE_VECTORS = 1024

# Floating-point tolerance for the angle bound that is used to skip comparisons.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold and recall settings for the near-duplicate search.

    Two vectors are neighbors if their cosine similarity is at least ``threshold``. Each pass
    compares a vector with the previous ``window`` vectors. The number of passes is chosen so that a
    pair exactly at the threshold is missed with probability ``miss_rate``, assuming the other
    vectors are uniformly distributed. The sketch filter's false negative rate is 100 times lower.
    """

    threshold: float = 0.95
    window: int = 256
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1 and self.window > 0):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and window above 0"
            )

    def passes(self, num_vectors: int) -> int:
        if num_vectors <= self.window + 1:
            return 1
        recall_per_pass = self.same_bit ** max(math.log2(num_vectors / self.window), 1)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-recall_per_pass))

    @property
    def same_bit(self) -> float:
        """Probability that a random projection gives a pair at the threshold the same sign."""
        return 1 - math.acos(self.threshold) / math.pi

    @property
    def least_same_bits(self) -> int:
        """Minimum number of matching sketch bits for two vectors to be a candidate pair."""
        p, bits = self.same_bit, SKETCH_BITS
        binomial_pmf = (
            math.comb(bits, n) * p**n * (1 - p) ** (bits - n) for n in range(bits)
        )
        return sum(
            miss_prob <= self.miss_rate / 100 for miss_prob in accumulate(binomial_pmf)
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    search: VectorSearchConfig = VectorSearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near duplicates and return ``(vec_id, n_links, component_id, kept)`` for every row.

    ``n_links`` counts the other rows whose double-precision cosine similarity meets the threshold.
    ``component_id`` is the minimum id in the connected component, and ``kept`` marks that vector.

    A row has no neighbors if its id is null, or if its vector is null, empty, all zeros, or has a
    null or non-finite element. Vectors of different dimensions are never neighbors. Duplicate rows
    are neighbors of each other. Other columns are ignored, and empty input produces empty output.
    """
    vector = F.col(quoted(vector_col))
    is_valid = F.forall(vector, lambda x: is_finite(x)) & F.exists(
        vector, lambda x: x != 0
    )
    valid_vector = F.when(is_valid & id_as_bigint(id_col).isNotNull(), vector)
    df = vectors.select(id_as_bigint(id_col).alias("id"), valid_vector.alias("vector"))
    deduped = (
        df.dropna()
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("n"))
    )
    deduped = materialize(deduped)

    components = connected_components(
        _find_window_edges(deduped.select("id", "vector"), search)
    )
    roots = components.selectExpr("parent AS id", "parent").distinct()
    labels = materialize(components.union(roots).toDF("id", "group"))
    members = materialize(join_materialized(deduped, labels, ["id"]))
    near_dups = members.join(_count_neighbors(members, search.threshold), "id")
    exact_dups = join_materialized(deduped.filter("n > 1"), labels, ["id"], "left_anti")
    duplicates = near_dups.select("vector", "group", "near").union(
        exact_dups.select("vector", "id", "n")
    )
    return join_materialized(
        df, materialize(duplicates), ["vector"], "left"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(near - 1, 0) AS n_links",
        "coalesce(group, id) AS component_id",
        "id <=> coalesce(group, id) AS kept",
    )


def _find_window_edges(vectors: DataFrame, search: VectorSearchConfig) -> DataFrame:
    """Return spanning edges for the verified pairs from all passes."""
    candidates = join_materialized(
        vectors, materialize(_find_candidate_sets(vectors, search)), ["id"]
    )
    candidates = candidates.selectExpr(
        "id", "vector", "size(vector) AS size", "explode(sets) AS group"
    )
    verify = partial(_verify_candidates, search=search)
    return map_groups(candidates, ["group", "size"], EDGE_SCHEMA, verify)


def _find_candidate_sets(vectors: DataFrame, search: VectorSearchConfig) -> DataFrame:
    """Return ``(id, sets)`` with the candidate set ids of each vector in at least one set."""
    passes = search.passes(vectors.count())
    compute_keys = partial(_compute_sort_keys, passes=passes, seed=search.seed)
    sort_keys = vectors.mapInArrow(
        compute_keys, "id bigint, size int, pass int, key bigint"
    )
    # Sort only the keys. Each sketch is shuffled once to each block that needs it.
    ranked = with_sorted_row_numbers(
        sort_keys, "place", ["size", "pass", "key", F.xxhash64("id", "pass")]
    )
    positions = ranked.groupBy("id").agg(F.collect_list("place").alias("places"))
    sketches = vectors.mapInArrow(
        partial(_compute_sketches, seed=search.seed), "id bigint, sketch binary"
    )
    block_size = WINDOWS_PER_BLOCK * search.window
    blocks_expr = (
        f"sequence(place DIV {block_size}, (place + {search.window}) DIV {block_size})"
    )
    exploded = sketches.join(positions, "id").selectExpr(
        "id", "sketch", "explode(places) AS place"
    )
    exploded = exploded.selectExpr("*", f"explode({blocks_expr}) AS block")
    compare = partial(
        _find_block_candidates, window=search.window, least=search.least_same_bits
    )
    candidates = map_groups(
        exploded, ["block"], "id bigint, name bigint", compare, order_by=["place"]
    )
    return candidates.groupBy("id").agg(F.collect_set("name").alias("sets"))


def _compute_sort_keys(
    batches: Iterator[pa.RecordBatch], passes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for ids, matrix in _group_by_dimension(batches):
        for pass_idx in range(passes):
            keys = (
                _compute_projection_signs(matrix, KEY_BITS, [seed, pass_idx])
                .view(">i8")
                .ravel()
            )
            labels = [
                np.full(len(ids), label, np.int32)
                for label in (matrix.shape[1], pass_idx)
            ]
            columns = [ids, *labels, keys.astype(np.int64)]
            yield pa.record_batch(columns, ["id", "size", "pass", "key"])


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for ids, matrix in _group_by_dimension(batches):
        signs = _compute_projection_signs(matrix, SKETCH_BITS, [seed, 0, SKETCH_BITS])
        offsets = np.arange(len(ids) + 1) * signs.shape[1]
        yield pa.record_batch(
            [ids, buffers_to_strings(signs.ravel(), offsets, "binary")],
            ["id", "sketch"],
        )


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield ``(ids, matrix)`` for each distinct vector dimension in each batch."""
    for batch in batches:
        dims = list_sizes(batch["vector"])
        for dim in np.unique(dims):
            group = batch.filter(dims == dim)
            yield group["id"], _to_matrix_with_norms(group["vector"])[0]


def _compute_projection_signs(
    matrix: np.ndarray, num_bits: int, seed: list[int]
) -> np.ndarray:
    """Return the signs of ``num_bits`` random projections of each row, packed into bytes."""
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (matrix.shape[1], num_bits)
    )
    return np.packbits(matrix @ hyperplanes > 0, axis=1)


def _find_block_candidates(
    block: pa.RecordBatch, window: int, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build candidate sets by comparing each sketch in a sorted block with the preceding window.

    A set's id is a hash of its members, so it is the same in every pass that finds the set.
    """
    bits = np.unpackbits(strings_to_buffers(block["sketch"])[0]).reshape(
        len(block), SKETCH_BITS
    )
    signs = 2 * bits.astype(np.float32) - 1
    left, right = [], []
    for start in range(0, len(block), window):
        lookback_start = max(start - window, 0)
        stop = start + window
        sign_dot_products = signs[start:stop] @ signs[lookback_start:stop].T
        row, column = np.nonzero(sign_dot_products >= 2 * least - SKETCH_BITS)
        lag = row + start - (column + lookback_start)
        in_window = (lag > 0) & (lag <= window)
        left.append(row[in_window] + start)
        right.append(column[in_window] + lookback_start)
    # A block that crosses a pass boundary may contain the same vector twice.
    ids, indices = np.unique(block["id"].to_numpy(), return_inverse=True)
    roots = union_find(
        len(ids), indices[np.concatenate(left)], indices[np.concatenate(right)]
    )
    set_ids = np.zeros(len(ids), np.uint64)
    np.add.at(set_ids, roots, splitmix64(ids.astype(np.uint64)))
    is_candidate = np.bincount(roots)[roots] > 1
    return ids[is_candidate], set_ids.view(np.int64)[roots[is_candidate]]


def _verify_candidates(
    suspects: pa.RecordBatch, search: VectorSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return spanning edges for pairs meeting the threshold. Set size is bounded by block size."""
    matrix, norms = _to_matrix_with_norms(suspects["vector"])
    size = len(suspects)
    ids = suspects["id"].to_numpy()
    chunks = (
        slice(start, start + search.window) for start in range(0, size, search.window)
    )
    similarities = (
        _cosine_similarities(matrix, norms, rows, slice(None)) for rows in chunks
    )
    adjacency = np.vstack([chunk >= search.threshold for chunk in similarities])
    np.fill_diagonal(adjacency, True)
    # One edge per vector connects most of a dense set, so few pairs need to be enumerated.
    roots = union_find(size, np.arange(size), adjacency.argmax(axis=1))
    left, right = np.nonzero(adjacency & (roots[:, None] < roots))
    return build_spanning_edges(
        ids, ids[union_find(size, roots[left], roots[right])[roots]]
    )


def _count_neighbors(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``(id, near)``, counting same-group rows that meet the threshold, including itself."""
    elements = members.select(
        "group", F.posexplode(_l2_normalize(F.col("vector"))).alias("axis", "x")
    )
    axis_sums = elements.groupBy("group", "axis").agg(F.sum("x").alias("x"))
    sum_vector = F.sort_array(F.collect_list(F.struct("axis", "x")))["x"]
    centroids = axis_sums.groupBy("group").agg(sum_vector.alias("mean"))
    centroids = materialize(centroids.withColumn("mean", _l2_normalize(F.col("mean"))))
    similarity = _array_sum(
        F.zip_with(_l2_normalize(F.col("vector")), "mean", lambda a, b: a * b)
    )
    is_core = similarity >= math.cos(math.acos(threshold) / 2) + _TOLERANCE
    flagged = join_materialized(members, centroids, ["group"]).withColumn(
        "is_probe", ~is_core.eqNullSafe(True)
    )
    flagged = materialize(flagged.drop("mean"))

    core_members = flagged.filter("NOT is_probe")
    core_sizes = materialize(
        core_members.groupBy("group").agg(F.sum("n").alias("near"))
    )
    core_counts = join_materialized(core_members, core_sizes, ["group"]).select(
        "id", "near"
    )
    tiles = deal_tiles(flagged, build_tile_grid(flagged, F.lit(1), TILE_VECTORS))
    count_neighbors = partial(_count_tile_neighbors, threshold=threshold)
    tile_counts = map_groups(
        tiles, TILE_KEYS, "id bigint, near bigint", count_neighbors
    )
    return core_counts.union(tile_counts).groupBy("id").agg(F.sum("near").alias("near"))


def _count_tile_neighbors(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Count each probe's neighboring targets and each core target's neighboring probes."""
    ids = tile["id"].to_numpy()
    row_counts = tile["n"].to_numpy()
    probes, targets, is_peripheral = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("as_probe", "as_target", "is_probe")
    )
    adjacency = (
        _cosine_similarities(*_to_matrix_with_norms(tile["vector"]), probes, targets)
        >= threshold
    )
    is_core = ~is_peripheral[targets]
    counts = [
        adjacency @ row_counts[targets],
        row_counts[probes] @ adjacency[:, is_core],
    ]
    return np.concatenate([ids[probes], ids[targets][is_core]]), np.concatenate(counts)


def _to_matrix_with_norms(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a matrix with row norms, scaled exactly to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _cosine_similarities(
    matrix: np.ndarray, norms: np.ndarray, rows, columns
) -> np.ndarray:
    return matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])


def _l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length. A zero vector becomes an array of nulls."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda norm, x: F.hypot(norm, x),
        lambda norm: F.transform(vector, lambda x: F.try_divide(x, norm)),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
