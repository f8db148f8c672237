import math
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotledger.operators import columns, correlation, profiling
from lotledger.operators.evaluation import (
    compute_confusion_matrix,
    outcome_counts,
    with_classification_metrics,
)
from lotledger.operators.joins import join_null_safe, join_lookup
from lotledger.operators.numbering import (
    with_row_numbers,
    with_sorted_row_numbers,
    with_running_totals,
)
from lotledger.operators.quantiles import MIN_ROWS_FOR_BRACKETING
from lotledger.operators.ranking import head, keep_first, keep_last, tail
from lotledger.operators.scaling import fit_scales, standardize
from lotledger.plans.fraud.exploration import approx_describe
from tests.helpers import read_rows, collect_sorted_rows


def test_header_collisions_and_missing_columns_raise(spark):
    df = spark.createDataFrame([(1, 2)], ["Issued Date", "issued/date"])
    with pytest.raises(ValueError, match="collide as: issued_date"):
        columns.normalize_headers(df)
    with pytest.raises(ValueError, match="Missing columns: typo"):
        columns.drop_columns(df, ["Issued Date", "typo"])


def test_melt_preserves_nulls_and_handles_special_column_names(spark):
    schema = "`x.y` string, `$` int, `a``b` double, t string"
    wide_df = spark.createDataFrame([("a", 1, None, "n/a")], schema)
    long_df = columns.melt(
        wide_df, ["$", "a`b", "t"], keep=["x.y"], name="Date", value="Price $"
    )
    assert collect_sorted_rows(long_df) == [
        ("a", 0, "$", 1.0),
        ("a", 1, "a`b", None),
        ("a", 2, "t", None),
    ]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.none() | st.integers(0, 4), max_size=30))
def test_keep_first_and_keep_last_deduplicate_by_key(spark, keys):
    df = spark.createDataFrame(list(enumerate(keys)), "place int, key int").repartition(
        3
    )
    expected_last = {key: position for position, key in enumerate(keys)}
    assert (
        dict(collect_sorted_rows(keep_last(df, ["key"], ["place"]), "key", "place"))
        == expected_last
    )
    expected_first = {key: keys.index(key) for key in keys}
    assert (
        dict(collect_sorted_rows(keep_first(df, ["key"], ["place"]), "key", "place"))
        == expected_first
    )


def test_head_and_tail_return_rows_in_ascending_order(spark):
    df = spark.range(100).repartition(4)
    assert [row.id for row in head(df, ["id"], 2).collect()] == [0, 1]
    assert [row.id for row in tail(df, ["id"], 2).collect()] == [98, 99]


def test_row_numbers_are_contiguous_across_skewed_and_empty_partitions(spark):
    df = spark.range(1000, numPartitions=10).where("id between 250 and 420 or id > 990")
    numbered_df = with_row_numbers(df, "n", first=5)
    assert [n for (n,) in collect_sorted_rows(numbered_df, "n")] == list(
        range(5, 5 + df.count())
    )
    assert with_row_numbers(df.limit(0), "n").count() == 0


def test_sorted_row_numbers_and_running_totals_span_partitions(spark):
    df = (
        spark.range(30_000).selectExpr("id", "nullif(id % 3, 0) AS size").repartition(5)
    )
    numbered_df = with_sorted_row_numbers(df, "n", [F.desc("id")])
    assert (
        numbered_df.rdd.getNumPartitions() > 1
        and numbered_df.where("n + id != 30000").isEmpty()
    )
    totals = collect_sorted_rows(
        with_running_totals(df, ["id"], ["size"]), "id", "running_size", "total_size"
    )
    expected = accumulate(n % 3 for n in range(30_000))
    assert totals == [(n, total, 30_000) for n, total in enumerate(expected)]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_unsalted_join(spark, how, null_safe):
    key = F.expr(
        "int(CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END)"
    )
    df = spark.range(2000, numPartitions=5).withColumn("key", key)
    lookup_df = spark.range(1000).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")
    expected_df = (
        join_null_safe(df, lookup_df, ["key"], how)
        if null_safe
        else df.join(lookup_df, "key", how)
    )
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, ["key"], how, null_safe), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_distributes_skewed_key_across_partitions(spark):
    df = spark.range(80_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 < 9, -1, id) AS key"
    )
    joined_df = join_lookup(
        df, spark.range(-1, 80_000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("value"), F.sum("id"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 80_000
    assert max(row[1] for row in partition_stats) < 40_000


@pytest.mark.parametrize(
    "size", [4, MIN_ROWS_FOR_BRACKETING, 6 * MIN_ROWS_FOR_BRACKETING + 2]
)
def test_describe_matches_pandas_across_distributions(spark, size):
    rng = np.random.default_rng(size)
    pdf = pd.DataFrame(
        {
            "ascending": np.arange(size),
            "long_tailed": rng.standard_cauchy(size),
            "hot_value": np.where(rng.random(size) < 0.34, 0.0, rng.normal(size=size)),
            "two_halves": (np.arange(size) % 2) * 1e9 + rng.random(size),
            "constant": 0.1,
        }
    )
    summary = profiling.describe(spark.createDataFrame(pdf).repartition(16)).toPandas()
    actual = summary.set_index("column_name").loc[pdf.columns]
    assert actual.to_numpy() == pytest.approx(
        pdf.describe().T.to_numpy(), rel=1e-9, abs=1e-12
    )


def test_describe_returns_null_stats_for_columns_without_valid_values(spark):
    df = spark.createDataFrame(
        [(math.nan, 5, "soon")], "none double, one int, day string"
    )
    assert collect_sorted_rows(profiling.describe(df)) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 5.0, None, *[5.0] * 5),
    ]
    assert collect_sorted_rows(profiling.describe_dates(df, ["day"])) == [
        ("day", 0, 0, 1, *[None] * 6)
    ]


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    pdf = pd.DataFrame(read_rows(data_dir, "card_transactions"))
    summary = approx_describe(spark, data_dir).collect()
    assert len(summary) == 29
    for feature, count, min_value, *quartiles, max_value in summary:
        values = pdf[feature][np.isfinite(pdf[feature])]
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (probability + 0.001) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * count - 1


def test_finds_frequent_values_in_high_cardinality_column(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 101 = 0 THEN -2 ELSE id END AS value"
    )
    df = spark.range(100_000, numPartitions=7).selectExpr(value_expr)
    assert collect_sorted_rows(profiling.find_frequent_values(df, "value", 0.01)) == [
        (-1, 1000, 100_000)
    ]


def test_correlation_is_numerically_stable_with_large_offsets_and_chunking(
    spark, monkeypatch
):
    monkeypatch.setattr(correlation, "CHUNK_VALUES", 1)
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(25_000, 3)) @ rng.random((3, 3)), columns=[*"abc"]
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).sort_values("a")
    shifted_df = spark.createDataFrame(pdf + [1e9, 0, -1e7]).coalesce(2)
    expected = pdf.corr()
    for row in correlation.pairwise_correlation(shifted_df, [*"abc"]).collect():
        assert row.r == pytest.approx(expected[row.row_name][row.column_name], abs=1e-6)
    ranked = correlation.rank_by_correlation(shifted_df, [*"abc"], "c").collect()
    assert [row.r for row in ranked] == pytest.approx(
        sorted(expected["c"])[::-1], abs=1e-6
    )


def test_correlation_and_scaling_handle_extreme_values(spark):
    df = spark.createDataFrame(
        [(1e100, 1e200), (1.0, 1.0), (2.0, 3.0)], "a double, b double"
    )
    matrix = collect_sorted_rows(
        correlation.pairwise_correlation(df, ["a", "b"]), "row_name", "r"
    )
    assert ("a", 1.0) in matrix and not any(r != r for _, r in matrix)
    assert len(standardize(df, fit_scales(df, ["a", "b"])).collect()) == 3


def test_scaling_uses_population_stddev(spark):
    schema = "a double, b double, c double"
    train_df = spark.createDataFrame([(1.0, 5.0, None), (3.0, 5.0, None)], schema)
    scales = fit_scales(train_df, [*"abc"])
    assert collect_sorted_rows(standardize(train_df, scales)) == [
        (-1.0, 0.0, None),
        (1.0, 0.0, None),
    ]
    unseen_df = spark.createDataFrame([(math.inf, 7.0, 1.0)], train_df.schema)
    assert collect_sorted_rows(standardize(unseen_df, scales)) == [(None, 2.0, None)]


def test_classification_metrics_use_positive_class(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 0), (0, 0), (0, 0), (0, 0)], "label int, guess int"
    )

    def compute_metrics(prediction):
        return with_classification_metrics(
            df.agg(*outcome_counts(df.label, prediction))
        ).first()

    assert compute_metrics(df.guess == 1) == (3, 0, 1, 1, 1.0, 0.5, 2 / 3)
    assert compute_metrics(F.lit(False)) == (3, 0, 2, 0, 0.0, 0.0, 0.0)
    matrix_df = compute_confusion_matrix(df, df.label, df.guess)
    assert collect_sorted_rows(matrix_df) == [
        (0, 0, 3),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 1),
    ]


@pytest.mark.parametrize(
    "profile",
    [
        profiling.column_summary,
        profiling.rank_missing,
        profiling.uniqueness,
        profiling.describe,
        profiling.describe_approximately,
    ],
)
def test_profile_includes_every_column_for_empty_input(spark, profile):
    empty_df = spark.createDataFrame([], "a int, b double")
    assert collect_sorted_rows(profile(empty_df), "column_name") == [("a",), ("b",)]
