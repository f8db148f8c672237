"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

import math

import numpy as np

from lotledger.llm import embeddings
from lotledger.llm.embeddings import VectorSearchConfig, find_near_duplicate_vectors
from lotledger.session import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_deduplicate(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    labels = reference_connected_components(
        range(len(matrix)), np.argwhere(np.triu(is_similar, 1)).tolist()
    )
    return [
        (n, is_similar[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(matrix))
    ]


def rotate_vectors(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the inputs."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (
        np.sum(orthogonal * unit_vectors, axis=1, keepdims=True) * unit_vectors
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_handles_borderline_pairs_and_clusters_larger_than_window(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(embeddings, "TILE_VECTORS", 64)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(900, 32))
    pairs = [
        rotate_vectors(base[:150], 0.9501, rng),
        rotate_vectors(base[150:300], 0.9499, rng),
    ]
    tight, loose = (
        rotate_vectors(base[[300] * 200], cosine, rng) for cosine in (0.995, 0.97)
    )
    matrix = rng.permutation(
        np.vstack([base, *pairs, 7 * tight, loose, loose[[0] * 100]])
    )
    df = create_local_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA).repartition(
        5
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(df, VectorSearchConfig(window=16))
    ) == brute_force_deduplicate(matrix)


def test_candidate_sets_hold_only_likely_matches_and_are_deduplicated_across_passes(
    spark,
):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(600, 128))
    matrix = np.vstack([base, rotate_vectors(base[:100], 0.9501, rng)])
    df = create_local_df(
        spark, enumerate(matrix.tolist()), "id bigint, vector array<double>"
    )
    sets_by_id = dict(
        embeddings._find_candidate_sets(df, VectorSearchConfig(window=16)).collect()
    )
    assert sorted(sets_by_id) == [*range(100), *range(600, 700)]
    assert all(
        len(sets_by_id[n]) == 1 and sets_by_id[n] == sets_by_id[600 + n]
        for n in range(100)
    )
    assert len({set_ids[0] for set_ids in sets_by_id.values()}) == 100


def test_sketch_filter_retains_pairs_at_threshold():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_000, 64))
    left_bits, right_bits = (
        embeddings._compute_projection_signs(matrix, embeddings.SKETCH_BITS, [0])
        for matrix in (vectors, rotate_vectors(vectors, 0.95, rng))
    )
    min_matches = VectorSearchConfig().least_same_bits
    assert (
        np.unpackbits(~(left_bits ^ right_bits), axis=1).sum(axis=1).min()
        >= min_matches
    )
    assert (
        np.unpackbits(~(left_bits ^ right_bits[::-1]), axis=1).sum(axis=1).max()
        < min_matches
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    rows += [
        (24, [0.0, 1.0]),
        (24, [0.0, 1.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors),
    ]
    df = with_conflicting_columns(create_local_df(spark, rows, VECTOR_SCHEMA))
    assert collect_sorted_rows(find_near_duplicate_vectors(df)) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        *[(24, 1, 24, True)] * 2,
    ]


def test_pass_count_grows_with_table_size():
    assert (
        1
        == VectorSearchConfig().passes(200)
        < VectorSearchConfig().passes(10**5)
        < VectorSearchConfig().passes(10**9)
        < 100
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_local_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )
