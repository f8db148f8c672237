"""Tests for the corpus jobs on the sample tables."""

import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotledger.cli import find_jobs
from lotledger.llm import jobs
from tests.helpers import assert_matches_sql, read_rows, collect_sorted_rows
from tests.llm.corpus import collect_by_id, words_in


@pytest.fixture(scope="module")
def sample(sample_dir):
    return {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_cli_discovers_all_jobs():
    assert len(find_jobs([jobs])) == 10


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_documents,
        jobs.archive_pages,
        jobs.near_duplicate_embeddings,
        jobs.repeated_passages,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), job.__name__, sample_dir)


def test_quality_statistics_match_sql_and_decisions_match_labels(spark, sample_dir):
    quality_df = jobs.quality_outliers(spark, sample_dir)
    assert_matches_sql(
        quality_df.select(quality_df.columns[:7]), "text_statistics", sample_dir
    )
    results = collect_by_id(quality_df)
    kept_by_label = {0: [], 1: []}
    for label in read_rows(sample_dir, "labels"):
        if not results[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(results[label["doc_id"]].kept)
    assert np.mean(kept_by_label[0]) <= 0.1 and np.mean(kept_by_label[1]) >= 0.98


def test_toxicity_f1_score_on_held_out_labels(spark, sample_dir, sample):
    results = collect_by_id(jobs.toxicity_scores(spark, sample_dir))
    assert {n: row.held_out for n, row in results.items()} == {
        n: assign_fold(n, 4) == 2 for n in sample
    }
    assert all(row.predicted == (row.score >= 0.3) for row in results.values())
    labels = [
        row
        for row in read_rows(sample_dir, "labels")
        if results[row["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], results[row["doc_id"]].predicted) for row in labels]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.65


def test_language_accuracy_on_held_out_documents(spark, sample_dir, sample):
    results = collect_by_id(jobs.document_languages(spark, sample_dir))
    assert {n: row.held_out for n, row in results.items()} == {
        n: assign_fold(n, 5) == 0 for n in sample
    }
    is_correct = [
        row.lang_pred == sample[n]["lang"] for n, row in results.items() if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98


def test_sentence_pieces_match_reference_tokenizer(spark, sample_dir, sample):
    tokenizer = SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    assert collect_sorted_rows(
        jobs.sentence_pieces(spark, sample_dir), "doc_id", "ids", "round_trip"
    ) == [(n, tokenizer.encode(sample[n]["text"]), True) for n in sorted(sample)]


def test_mixture_matches_domain_weights(spark, sample_dir, sample):
    budget = jobs.MIXTURE_CONFIG.share * sum(
        len(words_in(row["text"])) for row in sample.values()
    )
    totals_df = jobs.source_mixture(spark, sample_dir).groupBy("domain").sum("n_taken")
    expected = {
        name: weight * budget
        for name, weight in jobs.MIXTURE_CONFIG.domains.listed.items()
    }
    assert dict(totals_df.collect()) == pytest.approx(expected, abs=1.5)


def test_compressed_tokens_match_reference_tokenizer(spark, sample_dir, sample):
    tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE)
    )
    expected, offset = [], 0
    for n in sorted(sample):
        ids = np.array(
            [*tokenizer.encode(sample[n]["text"], add_special_tokens=False).ids, 2],
            "<u4",
        )
        expected.append((n, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(jobs.compressed_tokens(spark, sample_dir)) == expected
