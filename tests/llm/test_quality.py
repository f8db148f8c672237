"""Tests for text statistics and minimum covariance determinant (MCD) outlier detection."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm.quality import (
    drop_outliers,
    evaluate_document_quality,
    text_statistics,
)
from lotledger.llm.robust import (
    chi_square_cdf,
    chi_square_quantile,
    with_robust_distances,
)
from lotledger.session import create_local_df
from tests.helpers import get_physical_plan, recorded_plans, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_in,
)


def counted_by_hand(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    chars = "".join(words)
    symbols, repeated_lines = len(re.findall("[#*$%&|<>]", chars)), len(lines) - len(
        set(lines)
    )
    uppercase = sum(map(str.isupper, chars))
    return (
        len(words),
        len(chars),
        symbols,
        repeated_lines,
        len(repeated_positions),
        len(lines),
        uppercase,
    )


def brute_force_mcd_distances(points, support_fraction):
    dim = points.shape[1]

    def estimate_covariance(subset, correction=1):
        return np.cov(subset.T, bias=True) * correction + np.eye(dim)

    def compute_distances(subset, fraction):
        correction = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dim), dim + 2
        )
        centered = points - subset.mean(axis=0)
        return np.sum(
            centered
            @ np.linalg.inv(estimate_covariance(subset, correction))
            * centered,
            axis=1,
        )

    subsets = map(
        np.array, combinations(points, math.ceil(support_fraction * len(points)))
    )
    best_subset = min(
        subsets, key=lambda subset: np.linalg.det(estimate_covariance(subset))
    )
    return compute_distances(
        points[
            compute_distances(best_subset, support_fraction)
            <= chi_square_quantile(0.975, dim)
        ],
        0.975,
    )


def test_text_statistics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "x\n \nx\nx \n\n \nx",
    ]
    texts += ["<b>É|#</b> 5% & *$", generate_text(1, 300) * 2, generate_text(2, 60_000)]
    results = collect_by_id(
        documents(spark, texts).select("doc_id", text_statistics(F.col("text")))
    )
    assert [tuple(results[n][1]) for n in range(len(texts))] == [
        *map(counted_by_hand, texts)
    ]


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_robust_distances_match_brute_force_mcd(spark, shuffled_joins):
    rng = np.random.default_rng(0)
    groups = {}
    for name in "abc":
        inliers = rng.normal(0, 30, (10, 1)) * [1, 1, -1] + rng.normal(0, 2, (10, 3))
        # These outliers mask each other under sample covariance, and no single feature reveals them.
        groups[name] = np.vstack(
            [inliers, rng.normal([30, -30, 30], 9, (3, 3))]
        ).round()
    rows = [
        (name, i, *point)
        for name in groups
        for i, point in enumerate(groups[name].tolist())
    ]
    rows += [("a", 99, None, 0.0, 0.0), ("alone", 0, 5.0, 5.0, 5.0)]
    df = create_local_df(
        spark, rows, "name string, at int, u double, v double, w double"
    )
    distances_df = with_robust_distances(
        df.repartition(3), F.col("name"), [*map(F.col, "uvw")], 0.75
    )
    results = {(row.name, row.at): row.distance for row in distances_df.collect()}
    assert results["a", 99] is None and results["alone", 0] == 0
    for name, points in groups.items():
        distances = [results[name, i] for i in range(len(points))]
        assert distances == pytest.approx(brute_force_mcd_distances(points, 0.75))
        assert max(distances[:10]) < 10 and min(distances[10:]) > 50


def test_detects_outliers_per_source(spark):
    def generate_tabular_text(seed):
        return generate_text(seed, 120).replace(" ", " | ")

    inliers = [(generate_text(seed, 60 + 20 * seed), "en", "web") for seed in range(30)]
    inliers += [(generate_tabular_text(seed), "en", "sheets") for seed in range(10)]
    inliers += [(generate_text(seed, 80, "de"), None, None) for seed in range(6)] * 2
    outliers = [
        (generate_tabular_text(50), "en", "web"),
        (generate_text(51, 99).upper(), "en", "web"),
    ]
    outliers += [
        (generate_text(52, 99) + "\nbuy" * 9, "en", "web"),
        (generate_text(53, 99), "en", "sheets"),
    ]
    outliers += [(generate_tabular_text(54), None, None)]
    base_failures = [
        (text, "en", "web")
        for text in (*EDGE_CASE_TEXTS, generate_text(55, 49), generate_text(56, 60) * 2)
    ]
    rows = [(n, *row) for n, row in enumerate(inliers + outliers + base_failures)]
    with recorded_plans() as plans:
        quality_df = evaluate_document_quality(
            with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))
        )
    assert not re.search(
        "Python|Pandas|InArrow", "".join(plans) + get_physical_plan(quality_df)
    )
    expected_flags = [(False, True)] * len(inliers) + [(False, False)] * len(outliers)
    expected_flags += [(True, False)] * len(base_failures)
    assert collect_sorted_rows(quality_df, "doc_id", "base_failed", "kept") == [
        (n, *flags) for n, flags in enumerate(expected_flags)
    ]


def test_drop_outliers_needs_no_ids_and_preserves_columns(spark):
    inliers = [
        (seed % 2 or None, generate_text(seed, 90), "en", None) for seed in range(8)
    ]
    rows = [
        *inliers,
        inliers[0],
        (1, generate_text(9, 90).upper(), "en", None),
        (None, None, None, None),
    ]
    df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    filtered_df = drop_outliers(df)
    assert filtered_df.dtypes == df.dtypes
    assert Counter(row[-4:] for row in filtered_df.collect()) == Counter(
        [*inliers, inliers[0]]
    )


def test_handles_empty_input(spark):
    assert evaluate_document_quality(documents(spark, [])).collect() == []
