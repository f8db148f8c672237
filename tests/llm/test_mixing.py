"""Tests for data mixing against hand-computed quotas and a sort-based reference sampler."""

from collections import Counter

from pyspark.sql import functions as F

from lotledger.llm import mixing
from lotledger.llm.mixing import Mixture, MixtureConfig, Weights
from lotledger.session import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, with_conflicting_columns

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, lang string, source string, size bigint"
MIXTURE_CONFIG = {
    "domain_of_source": {"novels": "books"},
    "other_domain": "web",
    "domains": Weights({"web": 3, "books": 1}),
    "languages": Weights({"en": 2, "de": 1}, other=0),
    "max_epochs": 1,
}


def quotas(spark, token_counts, **overrides):
    rows = [
        (n, *leaf.split(), size) for n, (leaf, size) in enumerate(token_counts.items())
    ]
    mixture = Mixture(
        create_local_df(spark, rows, SIZED_DOCUMENT_SCHEMA),
        MixtureConfig(**MIXTURE_CONFIG | overrides),
        F.col("size"),
    )
    quota_by_leaf = {
        f"{row.lang} {row.source}": row.quota for row in mixture.quotas().collect()
    }
    return [quota_by_leaf[leaf] for leaf in token_counts]


def test_shortfall_is_redistributed_to_siblings_first(spark):
    token_counts = {"en blogs": 50, "en news": 9000, "en wiki": 230, "de news": 9000}
    token_counts |= {"en novels": 9000, "fr news": 9000}
    # web/en keeps its 600-token quota. Wiki can supply a third of it, but not half the remainder.
    assert quotas(spark, token_counts, tokens=1200) == [50, 320, 230, 300, 300, 0]


def test_shortfall_propagates_to_parent_when_siblings_are_exhausted(spark):
    token_counts = {
        "en blogs": 50,
        "en news": 100,
        "de news": 200,
        "en novels": 900,
        "de novels": 900,
    }
    # Web supplies 700 of its 900 tokens in two epochs. Books split 501 with no rounding loss.
    assert quotas(spark, token_counts, tokens=1201, max_epochs=2) == [
        100,
        200,
        400,
        334,
        167,
    ]


def test_each_leaf_samples_a_prefix_of_seeded_epoch_order(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(mixing, "_BITS_PER_PASS", 4)
    rows = [
        (n, "en", "hot" if n % 7 else f"small{n % 2}", 1 + n * n % 97)
        for n in range(3000)
    ]
    df = create_local_df(spark, rows, SIZED_DOCUMENT_SCHEMA).repartition(5)
    mixture = Mixture(df, MixtureConfig(share=0.5, max_epochs=3, seed=5), F.col("size"))
    rows_by_epoch = [
        df.orderBy(F.xxhash64(F.lit(5), F.lit(epoch), "doc_id", "size")).collect()
        for epoch in range(3)
    ]
    expected, leaves = [], mixture.quotas().collect()
    for leaf in leaves:
        remaining = leaf.quota
        for epoch, epoch_rows in enumerate(rows_by_epoch):
            for row in epoch_rows:
                if row.source == leaf.source and remaining > 0:
                    expected.append((row.doc_id, epoch, min(row.size, remaining)))
                    remaining -= row.size
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    assert sum(n_taken for *_, n_taken in expected) == round(
        sum(row[3] for row in rows) / 2
    )
    assert collect_sorted_rows(mixture.draws(), "doc_id", "epoch", "n_taken") == sorted(
        expected
    )


def test_handles_edge_case_rows_and_budget_exceeding_corpus_size(spark):
    nonempty_rows = [
        (None, "a b", None, None),
        (1, "c " * 200_000, "en", None),
        *[(2, "d", None, "s")] * 2,
    ]
    rows = [*nonempty_rows, (3, None, "en", "s"), (4, " ", "de", "s")]
    df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    mixed_df = Mixture(df, MixtureConfig(share=10)).documents()
    assert mixed_df.dtypes == df.dtypes
    assert Counter(row[-4:] for row in mixed_df.collect()) == Counter(nonempty_rows * 2)


def test_handles_empty_input(spark):
    assert Mixture(documents(spark, []), MixtureConfig()).draws().collect() == []
