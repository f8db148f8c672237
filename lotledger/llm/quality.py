"""Quality filtering of documents that are statistical outliers for their language and source.

Two fixed rules reject documents that are too short or too repetitive. The rest are scored by their
robust distance from the centre of their group. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.joins import join_materialized, composite_join_key
from lotledger.llm.robust import chi_square_quantile, with_robust_distances
from lotledger.llm.tasks import rename_by_position, id_as_bigint, text_of
from lotledger.llm.words import WORD_PATTERN, extract_words
from lotledger.operators.partitions import repartition_if_few_splits
from lotledger.sources.folders import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
REPEAT_WINDOW = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Maps each feature to its smallest meaningful difference. Square roots and logs stabilize the
# variance of the ratios. When typical documents have no symbols or repeats, these steps allow about
# 0.1 symbols per word, or 25% repeated lines and words, as when a short page repeats its heading.
FEATURE_STEPS = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / n_words)": 0.07,
    "sqrt(n_dup_lines / n_lines)": 0.16,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_capitals / word_chars)": 0.08,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words or if more than
    ``max_repeat_percent`` of them are repeated. Otherwise it is compared with the most tightly
    clustered ``support`` fraction of its group, and kept if its squared distance is within the
    chi-square quantile at ``level``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    level: float = 0.999


def evaluate_document_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    group_cols: Sequence[str] = ("lang", "source"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` per row.

    Documents that fail the base rules are excluded from the estimates and have a null ``distance``.
    These include null and blank texts, whose counts are all 0. A null language or source forms its
    own group. Ids are only passed through, and duplicate rows are each counted. Other columns are
    ignored, and empty input returns an empty result.
    """
    scored_df = _evaluate_quality(
        docs, id_as_bigint(id_col), rules, group_cols, text_col
    )
    return scored_df.selectExpr(
        "label AS doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "sqrt(distance) AS distance"
    )


def drop_outliers(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    group_cols: Sequence[str] = ("lang", "source"),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_document_quality`, with all their columns.

    The join key is a digest of the group and text, so ids may be missing or duplicated.
    """
    content = F.concat_ws(
        "", composite_join_key(*map(text_of, group_cols)), text_of(text_col)
    )
    digest = F.unhex(F.left(F.sha2(content, 256), F.lit(32)))
    rejected_df = _evaluate_quality(docs, digest, rules, group_cols, text_col).filter(
        "NOT kept"
    )
    rejected_df = materialize(rejected_df.selectExpr("label AS c0").distinct())
    accepted_df = join_materialized(
        rename_by_position(docs.select(digest, "*")), rejected_df, ["c0"], "left_anti"
    )
    return accepted_df.drop("c0").toDF(*docs.columns)


def text_statistics(text: Column) -> Column:
    """Compute a struct of the ``STATISTICS`` for a text, in O(n log n) time in its length."""
    text = F.coalesce(text, F.lit(""))

    def build_stats(words: Column, lines: Column) -> Column:
        counts = [
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
            F.regexp_count(text, F.lit(UPPERCASE_PATTERN)),
        ]
        return F.struct(
            *(n.cast("bigint").alias(name) for n, name in zip(counts, STATISTICS))
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _bind_once(
        extract_words(text),
        lambda words: _bind_once(
            nonblank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _evaluate_quality(
    docs: DataFrame,
    row_key: Column,
    rules: QualityRules,
    group_cols: Sequence[str],
    text_col: str,
) -> DataFrame:
    group_key = composite_join_key(*map(text_of, group_cols))
    texts_df = docs.select(
        row_key.alias("label"), group_key.alias("kind"), text_of(text_col).alias("text")
    )
    stats_cols = F.inline(F.array(text_statistics(F.col("text"))))
    stats_df = materialize(
        repartition_if_few_splits(texts_df).select("label", "kind", stats_cols)
    )
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    stats_df = stats_df.withColumn("base_failed", too_short | too_repetitive)

    base_passed = ~F.col("base_failed")
    features = [
        F.when(base_passed, F.expr(feature) / step)
        for feature, step in FEATURE_STEPS.items()
    ]
    scored_df = with_robust_distances(stats_df, F.col("kind"), features, rules.support)
    is_outlier = F.col("distance") > chi_square_quantile(rules.level, len(features))
    return scored_df.withColumn("kept", base_passed & ~is_outlier.eqNullSafe(True))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("place")
        )

    # Sorting hashes with the position in the low 32 bits is cheap and leaves few strings to build.
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    keys = F.transform(
        start_words, lambda _, i: F.shiftleft(F.xxhash64(*get_ngram(i)), 32) + i
    )
    candidates = _find_duplicate_items(keys, lambda key: F.shiftright(key, 32))
    ngrams = F.transform(
        candidates,
        lambda key: build_ngram_struct(key.bitwiseAND(2**32 - 1).cast("int")),
    )
    positions = F.sort_array(
        _find_duplicate_items(ngrams, lambda ngram: ngram["words"])["place"]
    )

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(REPEAT_WINDOW)
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), ngram_size)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return _bind_once(positions, count_covered_words)


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key = key(F.get(sorted_items, i - 1))
            next_key = key(F.get(sorted_items, i + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return _bind_once(F.sort_array(items), filter_adjacent_duplicates)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
