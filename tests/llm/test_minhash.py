"""Tests for circulant MinHash deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from lotledger.llm import minhash
from lotledger.llm.minhash import (
    CirculantMinHash,
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from lotledger.llm.tiles import deal_tiles
from lotledger.session import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
    words_in,
)


def brute_force_deduplicate(texts, shingle_size, threshold_pct):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in words_in(text)]
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
    ]
    labels = reference_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in range(len(texts))
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = words_in(text), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_signature_holds_minimum_of_each_circular_shift():
    hasher = CirculantMinHash(16, seed=3, universe_bits=6)
    permutation = hasher.circle[:64]
    assert sorted(hasher.scatter) == sorted(permutation) == list(range(64))
    shingles = np.array([1, 5, 17, 63], np.uint64)
    expected = [
        np.roll(permutation, -shift)[hasher.scatter[shingles]].min()
        for shift in range(16)
    ]
    assert list(hasher.signature(shingles)) == expected


def test_signature_agreement_estimates_jaccard_similarity():
    hasher = CirculantMinHash(2000, seed=0, universe_bits=16)
    shingles = np.arange(5000)
    agreement = np.mean(
        hasher.signature(shingles[:4000]) == hasher.signature(shingles[1000:])
    )
    assert agreement == pytest.approx(0.6, abs=0.04)


def test_handles_edge_case_texts_transitive_matches_and_exact_threshold(spark):
    words = [f"w{n}" for n in range(102)]
    chain = [generate_text(1, 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\n\nWORDS ",
        "É",
        "é",
        "a a a a",
        "a a a",
        "a a",
    ]
    texts += [" ".join(words), " ".join(words[:87]), " ".join(words[16:])]
    texts += [
        *chain[::-2],
        *chain[1::2],
        generate_text(2, 50_000),
        apply_random_edits(generate_text(2, 50_000), 0, 500),
    ]
    df = with_conflicting_columns(documents(spark, texts))
    assert collect_sorted_rows(
        find_near_duplicates(df, MinHashConfig(3, 0.85))
    ) == brute_force_deduplicate(texts, 3, 85)


def test_large_bucket_with_false_positives_is_compared_in_tiles(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(minhash, "TILE_SHINGLES", 4000)
    base = generate_text(3, 200)
    # The first members of most buckets resemble the others but fall below the similarity threshold.
    texts = [apply_random_edits(base, seed, 6) for seed in range(60)]
    texts += [
        apply_random_edits(base, seed, 1 + seed % 5) for seed in range(60, 260)
    ] + [texts[7]] * 50
    expected = brute_force_deduplicate(texts, 5, 80)
    assert 60 < len({row[2] for row in expected}) < 160
    assert (
        collect_sorted_rows(find_near_duplicates(documents(spark, texts))) == expected
    )


def test_avoids_all_pairs_comparison_for_shared_boilerplate(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(minhash, "TILE_SHINGLES", 2000)
    template = " ".join(f"w{n}" for n in range(172))
    # 170 shared and 30 unshared shingles give Jaccard 0.85: 25 + 5 unique words match, 26 + 5 don't.
    suffix_lengths = [40 + n % 20 for n in range(300)] + [26, 25, 18, 5]
    texts = [
        f"{template} {generate_text(seed, length)}"
        for seed, length in enumerate(suffix_lengths)
    ]
    texts += [apply_random_edits(texts[n], n, 1) for n in range(10)]
    grid_row_counts = []

    def deal_tiles_spy(members_df, grid_df):
        grid_row_counts.extend(row.probe_parts for row in grid_df.collect())
        return deal_tiles(members_df, grid_df)

    monkeypatch.setattr(minhash, "deal_tiles", deal_tiles_spy)
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, texts), MinHashConfig(3, 0.85))
    )
    assert actual == brute_force_deduplicate(texts, 3, 85)
    assert [row[2] for row in actual[300:304]] == [300, 301, 301, 301]
    assert max(grid_row_counts) <= minhash.CROWDED_ROWS


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(4, 300)
    expected = [(None, text, None, None), (3, text, "en", "a"), (9, None, "en", "a")]
    rows = [
        *expected,
        expected[1],
        (7, text, "de", "b"),
        (8, apply_random_edits(text, 0, 1), "en", "a"),
    ]
    df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "lang", "source")
        == expected
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
