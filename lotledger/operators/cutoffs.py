"""Find where each group's running total reaches a target, without sorting entire groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.joins import join_lookup
from lotledger.sources.folders import materialize


def find_cutoffs(
    df: DataFrame,
    targets_df: DataFrame,
    group_key: str,
    sort_key: Column,
    weight: Column,
    max_group_size: int,
    bits_per_pass: int,
) -> DataFrame:
    """Add ``cutoff`` to ``targets_df``: the sort key where a group's running weight reaches ``wanted``.

    ``sort_key`` is a struct whose first field is ``draw``, a 64-bit hash. It may reference the
    other columns of ``targets_df``. In the result, ``wanted`` is the weight still needed just
    before the cutoff, and ``weight`` is the total weight of the rows at the cutoff. Groups without
    a positive target are omitted.

    Uses radix selection: each aggregation pass resolves ``bits_per_pass`` more bits of the hash,
    until a group of ``max_group_size`` rows has few enough candidates to rank in a final pass.
    """
    group_cols = targets_df.drop("wanted").columns
    num_passes = max(max_group_size.bit_length() - 1, 0) // bits_per_pass
    prefixes = [
        F.shiftright(sort_key["draw"], 64 - bits_per_pass * (n + 1))
        for n in range(num_passes)
    ]
    cutoffs_df = targets_df.filter(F.col("wanted") > 0)
    is_candidate = F.lit(True)
    for bucket in [*prefixes, sort_key]:
        candidates_df = join_lookup(
            df, cutoffs_df.drop("weight"), [group_key], "inner"
        ).filter(is_candidate)
        buckets_df = candidates_df.groupBy(
            *group_cols, "wanted", bucket.alias("cutoff")
        )
        buckets_df = buckets_df.agg(F.sum(weight).alias("weight"))
        preceding_weight = F.sum("weight").over(
            Window.partitionBy(group_key).orderBy("cutoff")
        ) - F.col("weight")
        buckets_df = buckets_df.withColumn("wanted", F.col("wanted") - preceding_weight)
        cutoffs_df = materialize(buckets_df.filter("wanted BETWEEN 1 AND weight"))
        is_candidate = bucket == F.col("cutoff")
    return cutoffs_df
