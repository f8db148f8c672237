"""Helpers for joining a corpus to the narrow lookup tables derived from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from lotledger.operators.joins import join_lookup

BROADCAST_BYTES = 16 * 2**20


def join_materialized(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table that has at most a few rows per key.

    The lookup table's size is estimated first. If it fits within ``BROADCAST_BYTES``, it is
    broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled, with hot keys salted.
    """
    size_bytes = (
        lookup_df.agg(F.sum(sum(map(_estimate_value_bytes, lookup_df.schema)))).first()[
            0
        ]
        or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return join_lookup(df, lookup_df, join_keys, how)


def composite_join_key(*columns: Column) -> Column:
    """Combine string columns into a single null-safe join key."""
    return F.to_json(F.array(*columns))


def _estimate_value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType):
        return 8 + 8 * F.zeroifnull(F.array_size(field.name))
    return F.lit(8)
