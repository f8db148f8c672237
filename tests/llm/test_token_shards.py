"""Tests for Re-Pair grammar compression and the token shard file format."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotledger.llm.jobs import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from lotledger.llm.repair import compress, expand_symbols
from lotledger.llm.token_shards import (
    ShardReader,
    read_documents,
    read_tokens,
    serialize_shard,
    write_token_shards,
)
from lotledger.session import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_task_retry,
    generate_text,
    with_conflicting_columns,
)

PHRASES = st.lists(
    st.sampled_from([0, 1, 2, 70_000, 2**32 - 1]), min_size=1, max_size=4
)
REPEATED_PHRASES = st.lists(st.tuples(PHRASES, st.integers(1, 40)), max_size=12)
BYTE_TOKENIZER = "byte_bpe_50k.json"


@given(REPEATED_PHRASES)
@settings(deadline=None, max_examples=300)
def test_grammar_compression_round_trips(runs):
    ids = np.array([n for phrase, repeats in runs for n in phrase * repeats], np.uint32)
    grammar, sequence = compress(ids)
    assert np.array_equal(expand_symbols(grammar, sequence), ids)
    for symbol, children in enumerate(grammar.rules, len(grammar.alphabet)):
        assert children.max() < symbol
        assert grammar.lengths[symbol] == grammar.lengths[children].sum()


def test_nested_rules_compress_long_repeats():
    passage = np.random.default_rng(0).integers(50_000, size=300, dtype=np.uint32)
    for ids in (np.tile(passage, 200), np.zeros(60_001, np.uint32)):
        grammar, sequence = compress(ids)
        assert len(sequence) + 2 * len(grammar.rules) < len(ids) / 50


@pytest.mark.parametrize("alphabet", [50, 3000, 200_000])
def test_shard_supports_arbitrary_range_reads(alphabet):
    rng = np.random.default_rng(alphabet)
    phrases = rng.integers(alphabet, size=(30_000, 5), dtype=np.uint32)
    ids = phrases[rng.integers(len(phrases), size=300_000)].ravel()
    data = serialize_shard(pa.array([7]), np.array([len(ids)]), ids)
    assert len(data) < ids.nbytes / 1.5
    reader = ShardReader(pa.BufferReader(data))
    assert np.array_equal(reader.read(0, len(ids)), ids)
    for start in [
        0,
        len(ids) - 1,
        *reader.marks[1:4],
        *rng.integers(len(ids), size=50),
    ]:
        for length in (0, 1, 7, 9000):
            assert np.array_equal(
                reader.read(start, start + length), ids[start : start + length]
            )
    with pytest.raises(ValueError, match="not as long"):
        ShardReader(pa.BufferReader(data[:-2]))


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER_FILE, True), (BYTE_TOKENIZER, False)]
)
def test_documents_round_trip_in_order_and_match_tokenizer(
    spark, output_dir, name, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        "ΟΔΟΣ é ́İ it's ' s a<|endoftext|>b",
        generate_text(0, 30_000, "de"),
    ]
    texts += [generate_text(n % 40, 200, "fr") for n in range(100)]
    rows = [(None, "no id"), *((3 * n - 9, text) for n, text in enumerate(texts))]
    rows += [(999, "repeated row")] * 2
    df = with_task_retry(
        create_local_df(spark, rows[::-1], "doc_id bigint, text string")
    )
    manifest = write_token_shards(
        with_conflicting_columns(df),
        output_dir,
        resolve_tokenizer_path(name),
        2,
        by_word,
        5000,
    ).collect()
    files = sorted(f"file:{file}" for file in Path(output_dir).glob("*/*.repair*"))
    assert [
        shard.path for shard in sorted(manifest, key=lambda row: row.start)
    ] == files
    assert len(files) > 8

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    assert collect_sorted_rows(read_documents(spark, output_dir)) == [
        (doc_id, start, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, _), start, doc_tokens in zip(rows, starts, ids)
    ]
    stream = np.concatenate(ids).astype("<u4")
    start = len(stream) - 20_000
    stop = len(stream) - 9
    chunks = collect_sorted_rows(read_tokens(spark, output_dir, start, stop))
    assert chunks[0][0] == start and 1 < len(chunks) < len(files)
    assert b"".join(data for _, data in chunks) == stream[start:stop].tobytes()


def test_by_word_rejects_tokenizer_that_encodes_whitespace(spark, output_dir):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    with pytest.raises(ValueError, match="white space"):
        write_token_shards(
            documents(spark, []), output_dir, tokenizer_path, 2, by_word=True
        )


def test_empty_input_round_trips(spark, output_dir):
    write_token_shards(
        documents(spark, []), output_dir, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 2
    )
    assert read_documents(spark, output_dir).collect() == []
