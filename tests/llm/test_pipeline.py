"""Tests for each stage of the corpus pipeline on synthetic documents."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lotledger.llm.jobs import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from lotledger.session import create_local_df
from lotledger.sources.folders import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    words_in,
)

SIZED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text("shared", 60)
    texts = {n: generate_text(n, 150 + n) for n in range(60)}
    texts |= {
        60: f"{generate_text(60, 99)} {passage}",
        61: f"{passage} {generate_text(61, 99)}",
        62: passage,
    }
    texts |= {70: texts[1], 71: f"{texts[2]} postscript"}
    texts |= dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text(80, 99).replace(" ", "### ")], 80)
    )
    rows = [
        (n, text, "en", "src1" if n % 9 == 0 else None, 0) for n, text in texts.items()
    ]
    df = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[3]], SIZED_DOCUMENT_SCHEMA)
    )

    results = [df]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    assert all(result.dtypes == df.dtypes for result in results[:-1])
    filtered, deduplicated, trimmed, mixed, encoded = (
        result.collect() for result in results[1:]
    )

    assert sorted(row.doc_id for row in filtered) == sorted([*range(63), 70, 71, 3])
    assert sorted(row.doc_id for row in deduplicated) == list(range(63))
    expected_texts = {n: texts[n] for n in range(60)} | {
        60: f"{generate_text(60, 99)} ",
        61: generate_text(61, 99),
    }
    assert {row.doc_id: row.text for row in trimmed} == expected_texts
    assert all(row.n_chars == len(row.text) for row in trimmed)

    doc_counts = Counter(row.doc_id for row in mixed)
    assert {doc_counts[n] for n in expected_texts if n % 9 == 0} == {2} and {
        doc_counts[n] for n in expected_texts
    } == {0, 1, 2}
    sampled_words, total_words = (
        sum(len(words_in(row.text)) for row in rows) for rows in (mixed, trimmed)
    )
    assert 0 <= sampled_words - round(0.8 * total_words) < 210

    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    assert Counter(row.doc_id for row in encoded) == doc_counts
    assert all(
        row.ids == tokenizer.encode(expected_texts[row.doc_id]) and row.round_trip
        for row in encoded
    )


def test_handles_empty_input(spark, tmp_path):
    create_local_df(spark, [], SIZED_DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
