"""Tests for word splitting, posting lists, connected components, tiling and sampling."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotledger.llm import joins
from lotledger.llm.components import EDGE_SCHEMA, connected_components
from lotledger.llm.postings import encode_postings, decode_postings
from lotledger.llm.samples import sample_by_label
from lotledger.llm.tasks import StringMemoizer
from lotledger.llm.tiles import deal_tiles, build_tile_grid
from lotledger.llm.words import hash_windows, hash_spans, locate_words, split_words
from lotledger.session import create_local_df
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import generate_text, reference_connected_components, words_in

TEXTS = st.lists(
    st.none() | st.text("ab\x00é😀 \t\n\x0b\r\x1c\x85", max_size=30), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_and_locate_words_agree(texts):
    expected = [words_in(text) for text in texts]
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    words, counts = split_words(batch)
    spans = locate_words(batch)
    decoded = [
        bytes(spans.data[a:b]).decode() for a, b in zip(spans.starts, spans.ends)
    ]
    assert words.to_pylist() == decoded == sum(expected, [])
    assert list(counts) == list(spans.counts) == list(map(len, expected))
    hashes = hash_spans(spans.data, spans.starts, spans.ends, 0)
    assert len(set(decoded)) == len(set(hashes)) == len(set(zip(decoded, hashes)))


@pytest.mark.parametrize("width", [1, 3, 35, 2048])
def test_window_hashes_match_only_for_equal_windows(width):
    # Use the Thue-Morse sequence, which causes collisions in polynomial hashes.
    sequence = [i.bit_count() % 2 for i in range(8192)]
    hashes = hash_windows(np.array([0x1234567, 0xABCDEF01], np.uint64)[sequence], width)
    windows = [bytes(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]
    assert len(hashes) == len(windows)
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


@given(
    st.lists(
        st.lists(st.integers(0, 2**40) | st.integers(0, 300)).map(sorted), max_size=5
    )
)
@settings(deadline=None)
def test_posting_lists_round_trip(lists):
    values = np.array(sum(lists, []), np.int64)
    counts = np.array([*map(len, lists)], np.int64)
    assert [
        list(part) for part in decode_postings(encode_postings(values, counts))
    ] == [list(values), list(counts)]


def test_memoizer_returns_correct_results_when_over_capacity():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return pa.array(map(len, words), pa.int64())

    memoizer = StringMemoizer(compute_lengths, capacity=500)
    for seed in range(20):
        words = ["often", *words_in(generate_text(seed, 20)), "often"]
        assert memoizer(pa.array(words)).to_pylist() == [*map(len, words)]
    assert computed_words.count("often") == 1 and len(memoizer.known) < 60


def test_connected_components_on_chain_and_star_graphs(spark, shuffled_joins):
    ids = random.Random(0).sample(range(-2000, 2000), 4000)
    edges = [*zip(ids[:2499], ids[1:2500]), *((ids[2500], node) for node in ids[2500:])]
    result_df = connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA).repartition(8)
    )
    expected = reference_connected_components(ids, edges + edges[::-1])
    assert collect_sorted_rows(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_each_probe_target_pair_shares_exactly_one_bounded_tile(spark):
    members_df = spark.range(400).selectExpr(
        "id", "id DIV 300 AS group", "id < 90 AS is_probe"
    )
    tile_rows = deal_tiles(
        members_df, build_tile_grid(members_df, F.lit(1), 30)
    ).collect()
    probes = [r for r in tile_rows if r.as_probe]
    targets = [r for r in tile_rows if r.as_target]
    pair_counts = Counter(
        (a.id, b.id) for a in probes for b in targets if a.tile == b.tile
    )
    assert pair_counts == Counter((a, b) for a in range(90) for b in range(300))
    assert max(Counter(row.tile for row in tile_rows).values()) < 100


def test_broadcasts_only_tables_below_size_threshold(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    for width, is_broadcast in ((10, True), (1000, False)):
        lookup_df = spark.range(3).selectExpr("id", f"repeat('x', {width}) AS text")
        joined_df = joins.join_materialized(spark.range(10), lookup_df, ["id"])
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 3


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [("many", generate_text(seed, 5)) for seed in range(200)] * 2
    rows += [("long", generate_text(seed, 50)) for seed in range(20)] + [
        ("few", "a"),
        ("few", None),
    ]
    df = create_local_df(spark, rows, "label string, text string")
    sample = sample_by_label(df, 30, 3000, seed=1)
    assert sample.equals(sample_by_label(df.repartition(5), 30, 3000, seed=1))
    sampled_rows = [tuple(row.values()) for row in sample.to_pylist()]
    assert Counter(label for label, _ in set(sampled_rows)) == {
        "many": 10,
        "long": 2,
        "few": 1,
    }
    assert len(sampled_rows) == 13 and set(sampled_rows) <= set(rows)
