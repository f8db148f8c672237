"""A seeded, stratified train/test split with exact class proportions.

Each row's key is hashed with the seed, and a class's test rows are those with the lowest hashes,
so the split reduces to one cutoff per class. Finding the cutoffs takes a few counting passes,
after which rows are assigned without a sort. Class sizes, quotas and cutoffs are DataFrames, so
any number of classes is supported.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import quoted
from lotledger.operators.cutoffs import find_cutoffs
from lotledger.operators.joins import join_lookup
from lotledger.operators.numbering import with_running_totals
from lotledger.sources.folders import materialize

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
SEED = 42

BITS_PER_PASS = 16


def compute_class_quotas(
    df: DataFrame, label: str, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return ``(label, train_rows, test_rows)`` for each class.

    The ``ceil(test_fraction * n)`` test rows are allocated by the largest remainder method. Ties
    go to the lower class label.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    sizes_df = materialize(
        df.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("size"))
    )
    total, null_label_count = sizes_df.agg(
        F.sum("size"), F.count_if(F.isnull("label"))
    ).first()
    if null_label_count:
        raise ValueError("A class label must be filled")
    test_count = math.ceil(Fraction(str(test_fraction)) * (total or 0))
    numerator_sql = f"CAST(size AS decimal(19)) * {test_count}"
    allocations_df = sizes_df.selectExpr(
        "*",
        f"{numerator_sql} DIV {total or 1} AS whole",
        f"-bigint({numerator_sql} % {total or 1}) AS claim",
        "1 AS place",
    )
    ranked_df = with_running_totals(
        allocations_df, ["claim", "label"], ["whole", "place"]
    )
    quota_sql = f"whole + int(running_place <= {test_count} - total_whole)"
    quotas_df = ranked_df.selectExpr(
        "label", f"size - ({quota_sql}) AS train_rows", f"{quota_sql} AS test_rows"
    )
    return materialize(quotas_df)


def split_by_class(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, which is ``train`` or ``test``. ``keys`` must identify the rows.

    The same rows and seed give the same split, however the rows are stored or partitioned.
    """
    # Flip the sign bit so the hashes sort as unsigned numbers. The keys break ties.
    key_hash = F.xxhash64(F.lit(seed), *keys).bitwiseXOR(-(2**63))
    sort_key = F.struct(key_hash.alias("draw"), *keys)
    sort_keys_df = df.select(F.col(label).alias("label"), sort_key.alias("ticket"))
    quotas_df = compute_class_quotas(df, label, test_fraction)
    max_class_size = (
        quotas_df.agg(F.max(F.col("train_rows") + F.col("test_rows"))).first()[0] or 0
    )
    targets_df = quotas_df.selectExpr("label", "test_rows AS wanted")
    weight = F.lit(1)
    cutoffs_df = find_cutoffs(
        sort_keys_df,
        targets_df,
        "label",
        F.col("ticket"),
        weight,
        max_class_size,
        BITS_PER_PASS,
    )
    if not cutoffs_df.filter("weight > wanted").isEmpty():
        raise ValueError("The keys of a split must identify its rows")
    joined_df = join_lookup(
        df, cutoffs_df.select("label", "cutoff").toDF(label, "_cutoff"), [label]
    )
    split = F.when(sort_key <= F.col("_cutoff"), TEST).otherwise(TRAIN)
    return joined_df.select(
        *map(quoted, df.drop("split").columns), split.alias("split")
    )
