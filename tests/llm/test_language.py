"""Tests for language identification on synthetic languages."""

import pyarrow as pa
import pytest

from lotledger.llm.language import count_ngrams, fit_language_model, identify_languages
from lotledger.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
LATIN_TO_CYRILLIC = str.maketrans("abcdeghiklnorstuvz", "абцдегхиклнорстувз")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 8 + n, lang), lang) for n in range(160) for lang in SYLLABLES
    ]
    # One language is also written in a second script.
    rows += [
        (generate_text(n, 50, "de").translate(LATIN_TO_CYRILLIC), "de")
        for n in range(30)
    ]
    rows += [(None, "xx"), ("123", "yy"), ("unlabelled", None)]
    return fit_language_model(
        with_conflicting_columns(create_local_df(spark, rows, LABELLED_SCHEMA))
    )


def predict_languages(spark, model, texts):
    predictions = collect_by_id(identify_languages(documents(spark, texts), model))
    return [predictions[n] for n in range(len(texts))]


def test_counts_ngrams_per_text_ignoring_case_and_punctuation():
    counts, letter_counts = count_ngrams(pa.array(["Ab, 12 aB!", None, "ab ab", "é"]))
    assert list(letter_counts) == [4, 0, 4, 1]
    # "ab ab" has a, b, _a, ab, b_, _ab and ab_ twice and b_a once; "é" has é, _é, é_ and _é_.
    assert list(counts.sizes) == [8, 0, 8, 4]
    assert list(counts.features[:8]) == list(counts.features[8:16])
    assert sorted(counts.weights[:8]) == [1] + [2] * 7


def test_held_out_accuracy(spark, model):
    assert model.languages == ["de", "en", "fr"] and len(model.centroids) > 6
    rows = [
        (generate_text(-n, 5 + 3 * n, lang), lang)
        for n in range(1, 60)
        for lang in SYLLABLES
    ]
    rows += [
        (generate_text(-n, 50, "de").translate(LATIN_TO_CYRILLIC), "de")
        for n in range(1, 10)
    ]
    predictions = predict_languages(spark, model, [text for text, _ in rows])
    assert [row.nearest_lang for row in predictions] == [lang for _, lang in rows]
    assert sum(row.rejected for row in predictions) <= 2


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{generate_text(0, 30, 'fr')} {'. ' * 100_000} {generate_text(0, 60_000)}"
    assert predict_languages(spark, model, [text])[0].language == "en"


def test_unknown_languages_are_rejected(spark, model):
    texts = ["wypyk zajmuk pollopo xaxum " * 20, "これは文です the " * 40]
    for row in predict_languages(spark, model, texts):
        assert (
            row.rejected
            and row.language == "und"
            and row.nearest_lang in model.languages
        )


def test_handles_edge_case_rows(spark, model):
    for text, row in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS)
    ):
        if any(map(str.isalpha, text or "")):
            assert row.nearest_lang in model.languages and 0 < row.score <= 1
        else:
            assert row[1:] == ("und", 0, True, "und")
    df = with_conflicting_columns(documents(spark, ["the", "the"]))
    rows = identify_languages(df, model, keep=["two words", "score"]).collect()
    assert rows == [rows[0]] * 2 and rows[0][:2] == ("two words", "en")
    assert predict_languages(spark, model, []) == []
    # Deliberately malformed UTF-8.
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'746865FF') AS text"
    )
    assert identify_languages(malformed_df, model).first().nearest_lang == "en"


def test_empty_training_set_yields_undetermined_language(spark):
    model = fit_language_model(create_local_df(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, model, ["some text"])[0][1:] == (
        "und",
        0,
        True,
        "und",
    )
