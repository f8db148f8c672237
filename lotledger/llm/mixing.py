"""Weighted corpus sampling over a hierarchy of domains, languages and sources.

A token budget is allocated top-down, with each node splitting its budget among its children by
weight. A child's shortfall is redistributed to its siblings first, and moves up to its ancestors'
siblings only once those are exhausted. Each leaf then samples its documents in a seeded order,
epoch by epoch, until its quota is met.

The hierarchy stays in a DataFrame, so it scales to any number of sources. Leaves are never sorted:
a few aggregation passes find the cutoff in each leaf's last epoch.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.joins import join_materialized, composite_join_key
from lotledger.llm.tasks import rename_by_position, id_as_bigint, text_of
from lotledger.llm.words import extract_words
from lotledger.operators.cutoffs import find_cutoffs
from lotledger.operators.partitions import repartition_if_few_splits
from lotledger.sources.folders import materialize

LEVELS = ("domain", "lang", "source")

# Number of sort key bits resolved per aggregation pass when searching for a leaf's cutoff.
_BITS_PER_PASS = 8


@dataclass(frozen=True)
class Weights:
    """Relative weights of sibling nodes. Unlisted and null names default to ``other``."""

    listed: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.listed.values(), self.other)
        ):
            raise ValueError("Weights must be finite and not negative")

    def of(self, name: Column) -> Column:
        return F.coalesce(
            _lookup_map_value(self.listed, name, "double"), F.lit(float(self.other))
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling weights and token budget for a mixture.

    The budget is ``tokens`` if set, otherwise ``share`` times the corpus token count. A document is
    sampled at most ``max_epochs`` times. A weight of 0 excludes the node's entire subtree.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    domains: Weights = Weights()
    languages: Weights = Weights()
    sources: Weights = Weights()
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs < 1 or self.share < 0 or (self.tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be at least 1, and the budget can't be negative"
            )


class Mixture:
    """Allocates token quotas across a corpus and samples documents to fill them.

    ``tokens`` is each document's token count and defaults to the word count of ``text``. Documents
    with no tokens, such as those with null text, are never sampled. A null language or source
    forms its own group. Rows with the same id and token count, including null ids, are sampled
    together. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        recipe: MixtureConfig,
        tokens: Column | None = None,
        id_col: str = "doc_id",
        lang_col: str = "lang",
        source_col: str = "source",
    ):
        self._docs, self._recipe = docs, recipe
        token_count = (
            F.size(extract_words(text_of("text"))) if tokens is None else tokens
        )
        self._inputs = [
            id_as_bigint(id_col).alias("id"),
            text_of(lang_col).alias("lang"),
            text_of(source_col).alias("source"),
            token_count.cast("bigint").alias("n_tokens"),
        ]
        token_counts_df = materialize(
            repartition_if_few_splits(docs).select(self._inputs)
        )
        self._sized = _with_leaf_key(token_counts_df.filter("n_tokens > 0"))
        self._leaves = materialize(_allocate_quotas(self._sized, recipe))
        self._prefixes = materialize(_prefixes(self._sized, self._leaves, recipe.seed))

    def quotas(self) -> DataFrame:
        """Return ``(domain, lang, source, n_docs, tokens, quota)`` for each leaf.

        The quotas sum to the budget, unless the corpus is too small to meet it.
        """
        return self._leaves.select(*LEVELS, "n_docs", "tokens", "quota")

    def draws(self) -> DataFrame:
        """Return ``(doc_id, domain, lang, source, epoch, n_tokens, n_taken)`` for each sample.

        Epochs are zero-based. ``n_taken`` is the number of tokens that fit within the quota, which
        is less than ``n_tokens`` only for the last document sampled from a leaf.
        """
        sampled_df = self._draw(self._sized)
        return sampled_df.selectExpr(
            "id AS doc_id", *LEVELS, "epoch", "n_tokens", "n_taken"
        )

    def documents(self) -> DataFrame:
        """Return the full input row for each sample in :meth:`draws`."""
        df = rename_by_position(self._docs.select(F.struct(self._inputs), "*"))
        # Use a generator so the token count is computed once, not again for every filter on it.
        token_counts_df = df.select(F.inline(F.array("c0")), *df.columns[1:])
        return (
            self._draw(_with_leaf_key(token_counts_df))
            .select(df.columns[1:])
            .toDF(*self._docs.columns)
        )

    def _draw(self, df: DataFrame) -> DataFrame:
        df = join_materialized(df.filter("n_tokens > 0"), self._prefixes, ["leaf"])
        df = df.withColumn("turn", _last_epoch_sort_key(self._recipe.seed))
        num_epochs_expr = "full_epochs + IF(turn <= last_turn, 1, 0)"
        epoch_expr = f"explode(IF({num_epochs_expr} > 0, sequence(0, {num_epochs_expr} - 1), array())) AS epoch"
        n_taken_expr = "IF(epoch = full_epochs AND turn = last_turn, least(n_tokens, wanted), n_tokens)"
        return df.selectExpr("*", epoch_expr).withColumn(
            "n_taken", F.expr(n_taken_expr)
        )


def _allocate_quotas(token_counts_df: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Allocate the token budget top-down and return each leaf with its ``quota``."""
    leaves = token_counts_df.groupBy("leaf", "lang", "source").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("tokens")
    )
    mapped_domain = _lookup_map_value(
        recipe.domain_of_source, F.col("source"), "string"
    )
    leaves = materialize(
        leaves.withColumn("domain", F.ifnull(mapped_domain, F.lit(recipe.other_domain)))
    )
    budget = recipe.tokens
    if budget is None:
        budget = round(recipe.share * (leaves.agg(F.sum("tokens")).first()[0] or 0))

    weight_configs = (recipe.domains, recipe.languages, recipe.sources)
    weights = {
        level: config.of(F.col(level)) for level, config in zip(LEVELS, weight_configs)
    }
    eligible_leaves = leaves.filter(F.least(*weights.values()) > 0)
    quotas = None
    for depth, level in enumerate(LEVELS):
        nodes = eligible_leaves.groupBy(
            composite_join_key(F.lit(""), *LEVELS[:depth]).alias("parent"),
            composite_join_key(F.lit(""), *LEVELS[: depth + 1]).alias("node"),
            weights[level].alias("weight"),
        ).agg((F.sum("tokens") * recipe.max_epochs).alias("supply"))
        if quotas is None:
            nodes = nodes.withColumn("budget", F.lit(budget).cast("bigint"))
        else:
            nodes = nodes.join(quotas.toDF("parent", "budget"), "parent")
        quotas = _allocate_child_quotas(nodes)
    leaves = leaves.withColumn("node", composite_join_key(F.lit(""), *LEVELS))
    return leaves.join(quotas, "node", "left").fillna(0, ["quota"]).drop("node")


def _allocate_child_quotas(nodes: DataFrame) -> DataFrame:
    """Return ``(node, quota)``, splitting each parent's budget by weight, capped at child supply.

    Children reach their cap in ascending order of supply per unit weight. The rest split the
    remaining budget, using cumulative rounding to preserve the total.
    """
    supply, weight = F.col("supply"), F.col("weight")
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(supply / weight, "node")
    desc_window = parent_window.orderBy((supply / weight).desc(), F.desc("node"))
    available_budget = F.col("budget") - (F.sum(supply).over(asc_window) - supply)
    nodes = nodes.withColumn(
        "dry", supply * F.sum(weight).over(desc_window) <= available_budget * weight
    )

    is_capped = F.col("dry")
    remaining_budget = F.col("budget") - F.sum(
        F.when(is_capped, supply).otherwise(0)
    ).over(parent_window)
    cumulative_weight = F.sum(F.when(is_capped, 0.0).otherwise(weight)).over(asc_window)
    nodes = nodes.withColumns({"rest": remaining_budget, "reached": cumulative_weight})
    cumulative_fraction = F.try_divide("reached", F.max("reached").over(parent_window))
    nodes = nodes.withColumn(
        "so_far", F.round(F.col("rest") * cumulative_fraction).cast("bigint")
    )
    allocation = F.col("so_far") - F.lag("so_far", 1, 0).over(asc_window)
    quota = F.when(is_capped, supply).otherwise(F.least(allocation, supply))
    return nodes.select("node", quota.alias("quota"))


def _prefixes(token_counts_df: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Return each leaf's ``full_epochs``, plus the cutoff and token quota of its partial epoch."""
    max_leaf_docs = leaves.agg(F.max("n_docs")).first()[0] or 0
    leaves = leaves.selectExpr(
        "leaf",
        "domain",
        "int(quota DIV tokens) AS full_epochs",
        "quota % tokens AS wanted",
    )
    sort_key = F.struct(_last_epoch_sort_key(seed).alias("draw"))
    weight = F.col("n_tokens")
    cutoffs = find_cutoffs(
        token_counts_df, leaves, "leaf", sort_key, weight, max_leaf_docs, _BITS_PER_PASS
    )
    cutoff_keys = cutoffs.selectExpr("leaf", "wanted", "cutoff.draw AS last_turn")
    return leaves.drop("wanted").join(cutoff_keys, "leaf", "left")


def _last_epoch_sort_key(seed: int) -> Column:
    """Return a document's sort key in its leaf's last epoch. The order differs per epoch."""
    return F.xxhash64(F.lit(seed), "full_epochs", "id", "n_tokens")


def _with_leaf_key(df: DataFrame) -> DataFrame:
    return df.withColumn("leaf", composite_join_key("lang", "source"))


def _lookup_map_value(table: Mapping, key: Column, value_type: str) -> Column:
    map_literal = F.from_json(
        F.lit(json.dumps(dict(table))), f"map<string, {value_type}>"
    )
    return F.try_element_at(map_literal, key)
