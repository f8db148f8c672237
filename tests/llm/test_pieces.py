"""Tests that the transducers produce the same token IDs and text as the SentencePiece library."""

import random
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from lotledger.llm.jobs import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from lotledger.llm.pieces import decode_pieces, encode_pieces
from lotledger.llm.transducer import PieceTransducer
from lotledger.session import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

PIECE_TYPES = model_format.ModelProto.SentencePiece
TEXT_FRAGMENTS = [
    *"abc",
    "the",
    "ing",
    " ",
    " " * 7,
    "\n",
    "\t",
    "▁",
    "é",
    "é",
    "ａ",
    "ﬁ",
    "😀",
    "<s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


def small_unigram_model(byte_fallback):
    """Build a serialized model with a synthetic vocabulary and the default normalization rules."""
    model = model_format.ModelProto()
    rng = random.Random(0)
    model.trainer_spec.byte_fallback = byte_fallback
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    rules = model_format.ModelProto.FromString(
        rules
    ).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.precompiled_charsmap = rules
    model.pieces.add(piece="<unk>", type=PIECE_TYPES.UNKNOWN)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=PIECE_TYPES.BYTE)
    bigrams = [
        "".join(chars) for chars in product("▁abc", "abc") if len(set(chars)) > 1
    ]
    for piece in [*"▁abcé", *bigrams, "fi", "▁the"]:
        model.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    return model.SerializeToString()


@cache
def both(kind):
    if kind == "bpe":
        model = Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    else:
        model = small_unigram_model(byte_fallback=kind == "unigram with bytes")
    return PieceTransducer(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize("kind", ["bpe", "unigram", "unigram with bytes"])
@given(texts=TEXTS)
@settings(deadline=None, max_examples=300)
def test_encoding_and_decoding_match_sentencepiece(kind, texts):
    transducer, reference = both(kind)
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert transducer.decode(ids).to_pylist() == [
        reference.decode(seq) for seq in ids.to_pylist()
    ]


@given(
    st.lists(st.integers(0, 300) | st.sampled_from([1, 28705]) | st.integers(0, 31_999))
)
@settings(deadline=None, max_examples=300)
@example([197, 1, 131])
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    transducer, reference = both("bpe")
    assert transducer.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == reference.decode(ids)


def test_rejects_model_with_user_defined_pieces():
    model = model_format.ModelProto.FromString(small_unigram_model(True))
    model.pieces.add(piece="<tool>", type=PIECE_TYPES.USER_DEFINED)
    with pytest.raises(ValueError, match="user-defined"):
        PieceTransducer(model.SerializeToString())


def test_dataframe_encode_decode_round_trip(spark):
    model_file = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    reference = both("bpe")[1]
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        generate_text(0, 60_000, "fr"),
        "ab" * 20_000,
        " " * 999,
        "a▁b",
    ]
    df = with_conflicting_columns(documents(spark, texts))
    encoded_df = encode_pieces(df, model_file, verify=True, keep=["doc_id", "ids"])
    encoded = collect_by_id(encoded_df)
    decoded = collect_by_id(decode_pieces(encoded_df, model_file))
    for n, text in enumerate(texts):
        ids = reference.encode(text or "")
        assert encoded[n] == (n, ids, len(ids), text != "a▁b")
        assert decoded[n].text == (text or "").replace("▁", " ")
    assert encode_pieces(documents(spark, []), model_file).collect() == []


def test_decodes_edge_case_ids(spark):
    rows = [(None, None), (1, []), (2, [1, 272, 2]), (3, [None]), (4, [-5])]
    rows += [(5, [2**40]), (6, [258])]
    df = create_local_df(spark, rows, "doc_id bigint, ids array<bigint>")
    texts = [
        text
        for _, text in collect_sorted_rows(
            decode_pieces(df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
        )
    ]
    assert texts == ["", "", "the", " ⁇ ", " ⁇ ", " ⁇ ", "�"]
