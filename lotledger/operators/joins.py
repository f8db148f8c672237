"""Joins that handle skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import case_insensitive_columns, quoted

# Keys that may account for at least this fraction of the rows are salted.
HOT_KEY_FRACTION = 0.001
# Maximum batch keys to broadcast (16 bytes each) to filter a stored table without a shuffle.
MAX_BATCH_KEYS = 1_000_000
# Up to this many keys are also pushed down to Parquet as an IN list; more use a range predicate.
MAX_IN_LIST_KEYS = 1_000

_SALT_COL = "_salt"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key.

    A lookup table within the session's broadcast threshold is left for Spark to broadcast.
    Otherwise, one pass finds up to ``1 / HOT_KEY_FRACTION`` hot keys. Their rows are salted and
    their lookup rows replicated once per salt, so no task receives all rows of a hot key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If ``df`` results from other
    joins, pass its source as ``origin`` to detect hot keys there and avoid recomputing the joins.
    """
    keys = list(keys)
    if not within_broadcast_limit(lookup_df):
        is_hot = _is_hot_key(df if origin is None else origin, keys)
        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # A retried task keeps its partition id, so the salt is stable across retries.
        df = df.withColumn(
            _SALT_COL, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
        )
        max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
        lookup_df = lookup_df.withColumn(
            _SALT_COL, F.explode(F.sequence(F.lit(0), max_salt))
        )
        keys.append(_SALT_COL)
    joined_df = (
        join_null_safe(df, lookup_df, keys, how)
        if null_safe
        else df.join(lookup_df, keys, how)
    )
    return joined_df.drop(_SALT_COL)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe equality, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    conditions = (
        F.col(quoted(key)).eqNullSafe(F.col(alias))
        for key, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*right_aliases.values())


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str], ignore_case: bool = False
) -> DataFrame:
    """Prefilter a stored table by a batch's keys, without shuffling the table.

    A join is still required, because unmatched rows may remain. The table is returned unfiltered
    if it is small enough to broadcast or the batch has more than ``MAX_BATCH_KEYS`` keys.
    """
    if within_broadcast_limit(df):
        return df
    dtypes = dict(df.dtypes)
    key_cols = (
        case_insensitive_columns(df, keys)
        if ignore_case
        else [F.col(quoted(key)) for key in keys]
    )
    key_hash = F.xxhash64(
        *(column.try_cast(dtypes[key]) for column, key in zip(key_cols, keys))
    )
    int_key = (
        key_cols[0] if dtypes[keys[0]].endswith("int") else F.lit(None).cast("int")
    )
    batch_keys = (
        batch_df.select(key_hash.alias("_digest"), int_key)
        .distinct()
        .limit(MAX_BATCH_KEYS + 1)
        .toArrow()
    )
    if len(batch_keys) > MAX_BATCH_KEYS:
        return df
    if int_values := batch_keys[1].drop_null().unique().to_pylist():
        predicate = int_key.between(min(int_values), max(int_values))
        if len(int_values) <= MAX_IN_LIST_KEYS:
            predicate = F.expr(
                f"{quoted(keys[0])} IN ({', '.join(map(str, int_values))})"
            )
        df = df.filter(
            predicate | int_key.isNull() if batch_keys[1].null_count else predicate
        )
    hashes_df = df.sparkSession.createDataFrame(batch_keys.select(["_digest"]))
    return df.join(F.broadcast(hashes_df), key_hash == F.col("_digest"), "left_semi")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate in bytes. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def within_broadcast_limit(df: DataFrame) -> bool:
    """Whether Spark's estimate of the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= max(
        df.sparkSession._jconf.autoBroadcastJoinThreshold(), 0
    )


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching every hot key in ``df``. Its few false positives are harmless."""
    dtypes = dict(df.dtypes)
    # Cast so both sides hash a key identically, even if one is int and the other bigint.
    hash_sql = (
        f"xxhash64({', '.join(f'try_cast({quoted(k)} AS {dtypes[k]})' for k in keys)})"
    )
    hot_hashes = (
        df.selectExpr(f"{hash_sql} AS digest")
        .freqItems(["digest"], HOT_KEY_FRACTION)
        .first()[0]
    )
    return F.expr(
        f"{hash_sql} IN ({', '.join(f'{h}L' for h in hot_hashes)})"
        if hot_hashes
        else "false"
    )
