"""Tests for the GRU toxicity classifier. The insults are synthetic words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm import gru
from lotledger.llm.toxicity import fit_toxicity_model, featurize_texts, score_toxicity
from lotledger.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_in,
)

INSULTS = [
    stem + suffix
    for stem in ("zorgblat", "quixplum")
    for suffix in ("", "s", "y", "er", "ish")
]


def generate_toxic_text(seed, num_words, insults=INSULTS):
    words = words_in(generate_text(seed, num_words))
    rng = random.Random(seed)
    for insult in rng.choices(insults, k=2):
        words.insert(rng.randrange(num_words), insult)
    return " ".join(words)


def fit_model(spark, rows):
    rows_with_ids = [(n or None, *row) for n, row in enumerate([("no id", 1), *rows])]
    df = create_local_df(
        spark,
        rows_with_ids + rows_with_ids[:9],
        "doc_id bigint, text string, toxic int",
    )
    return fit_toxicity_model(
        with_conflicting_columns(df), with_conflicting_columns(df)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(n, 5 + n % 200), 0) for n in range(400)]
    rows += [(generate_toxic_text(n, 5 + n % 200), 1) for n in range(400, 800, 4)]
    rows += [
        (None, 1),
        (" ", 1),
        (generate_toxic_text(0, 9), None),
        (generate_text(1, 9), 7),
    ]
    return fit_model(spark, rows)


def score_texts(spark, model, texts):
    rows_by_id = collect_by_id(score_toxicity(documents(spark, texts), model))
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_outputs = rng.normal(size=4)
    tape = []
    gru.forward(weights, inputs, tape)
    gradients, d_inputs = gru.backward(weights, tape, d_outputs)
    for values, gradient in [
        (inputs, d_inputs),
        *zip(weights.values(), gradients.values()),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs) @ d_outputs
            values[index] += 1e-7
            numerical_gradient = (
                gru.forward(weights, inputs) @ d_outputs - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_windows_overlap_and_cover_every_word():
    windows, counts = featurize_texts(pa.array(["a b c d e f g h", None, "i"])).windows(
        4, 3
    )
    assert list(counts) == [3, 0, 1]
    assert windows.T.tolist() == [
        [0, 1, 2, 3],
        [3, 4, 5, 6],
        [6, 7, -1, -1],
        [8, -1, -1, -1],
    ]


def test_held_out_accuracy(spark, model):
    clean = [generate_text(n, 3 + n % 400) for n in range(1000, 1400, 2)]
    toxic = [generate_toxic_text(n, 3 + n % 400) for n in range(2000, 2400, 4)]
    variants = [
        generate_toxic_text(n, 80, ["Zorgblatting!", "QUIXPLUMMED"])
        for n in range(3000, 3020)
    ]
    flagged = [
        row.score >= 0.3 for row in score_texts(spark, model, clean + toxic + variants)
    ]
    assert (
        sum(flagged[:200]) <= 2
        and sum(flagged[200:300]) >= 98
        and sum(flagged[300:]) >= 18
    )


def test_detects_single_toxic_word_at_end_of_long_text(spark, model):
    text = generate_text("long", 100_000)
    clean, toxic = score_texts(spark, model, [text, f"{text} zorgblat"])
    assert clean.score < 0.3 < toxic.score
    assert 100_000 - model.window < toxic.worst_word <= 100_000


def test_scores_edge_case_inputs(spark, model):
    rows = score_texts(spark, model, [*EDGE_CASE_TEXTS, "x" * 500_000])
    assert [row[1:] for row in rows[:3]] == [(0, 0, None)] * 3
    assert all(0 <= row.score < 0.3 for row in rows)
    df = with_conflicting_columns(documents(spark, ["a", "a"]))
    scored_df = score_toxicity(df, model, keep=["score", "a.b"])
    assert scored_df.columns == ["a.b", "score", "n_windows", "worst_word"]
    assert len(scored_df.collect()) == 2 and len(set(scored_df.collect())) == 1
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.001), ([("a", 0)], 0.001), ([("a", 1)], 0.999)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, rows, score):
    model = fit_model(spark, rows)
    scores = [
        row.score for row in score_texts(spark, model, ["a", generate_text(0, 99)])
    ]
    assert scores == pytest.approx([score, score], abs=1e-5)
