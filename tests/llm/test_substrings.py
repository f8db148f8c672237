"""Tests for substring deduplication against a brute-force count of every window."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from lotledger.llm import substrings
from lotledger.llm.postings import decode_postings
from lotledger.llm.substrings import deduplicate_substrings, remove_duplicate_substrings
from lotledger.session import create_local_df
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_task_retry,
    generate_text,
    with_conflicting_columns,
    words_in,
)


def assert_matches_brute_force(result_df, texts, width):
    tokenized = [words_in(text) for text in texts]
    windows = [
        list(zip(*(words[offset:] for offset in range(width)))) for words in tokenized
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    rows_by_id = collect_by_id(result_df)
    assert len(rows_by_id) == len(texts)
    for doc_id, words in enumerate(tokenized):
        starts = [
            i for i, window in enumerate(windows[doc_id]) if window_counts[window] > 1
        ]
        covered = {start + offset for start in starts for offset in range(width)}
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(covered))
        assert [i for span in row.removed for i in range(*span)] == sorted(covered)
        assert words_in(row.text) == [
            word for i, word in enumerate(words) if i not in covered
        ]
        assert covered or row.text == texts[doc_id]


def test_removes_duplicate_substrings_at_any_position(spark):
    passage = generate_text(1, 35)
    too_short = generate_text(2, 34)
    intra_doc = generate_text(3, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage.upper(),
        f"{intra_doc} between {intra_doc}",
        "la " * 36,
        "li " * 35,
    ]
    texts += [
        f"{generate_text(n, n)}\n{passage}\t{generate_text(-n, n % 3)} x{n} {too_short}"
        for n in range(4, 200)
    ]
    texts += [f"{generate_text('long', 80_000)} {' '.join(words_in(passage))}"]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, texts)), 35
    )
    assert_matches_brute_force(result_df, texts, 35)
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[c0", final_plan)) == 2


@pytest.mark.parametrize(("width", "cells_per_byte"), [(1, 1.5), (7, 0.001), (8, 5000)])
def test_no_false_negatives_at_any_sketch_size(
    spark, monkeypatch, width, cells_per_byte
):
    monkeypatch.setattr(substrings, "CELLS_PER_BYTE", cells_per_byte)
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(100)] + [
        "rare"
    ]
    df = with_task_retry(documents(spark, texts))
    assert_matches_brute_force(remove_duplicate_substrings(df, width), texts, width)


def test_sketch_filters_most_unique_windows_before_exact_pass():
    texts = [generate_text(seed, 2000) for seed in range(10)]
    sketch_width = int(sum(map(len, texts)) * substrings.CELLS_PER_BYTE)
    processor = substrings._BlockProcessor(35, sketch_width, 1, [])
    blocks = [pa.table({"block": [n], "text": [text]}) for n, text in enumerate(texts)]
    merged_sketch = substrings.merge_sketches(
        pa.concat_tables(map(processor.sketch, blocks))
    )
    positions, _ = decode_postings(
        processor.suspects(blocks[0], merged_sketch[:1])["places"].combine_chunks()
    )
    assert len(positions) < 0.03 * 2000


def test_preserves_columns_and_drops_fully_duplicated_rows(spark):
    rows = [(None, "keep\na b c\nthis", "en", None), (None, "a b c too", None, "web")]
    rows += [(2, None, "en", "web"), *[(3, "the same row twice", "en", "web")] * 2]
    df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    deduplicated_df = deduplicate_substrings(df, 3)
    assert deduplicated_df.dtypes == df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_words") == [
        (None, "keep\nthis", "n_words"),
        (None, "too", "n_words"),
        (2, None, "n_words"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
