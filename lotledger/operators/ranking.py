"""Order-based row selection: deduplication by key, top N per group, head and tail.

Filtering on a rank lets Spark apply the limit inside every map task (``WindowGroupLimit``), so
only a few candidate rows per group are shuffled, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in the given order. Null keys compare equal."""
    return _deduplicate_by_key(rows, keys, [F.desc(name) for name in order_by])


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null keys compare equal."""
    return _deduplicate_by_key(rows, keys, [F.asc(name) for name in order_by])


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    measure_col: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's top ``n`` rows by ``measure_col``, descending with nulls last.

    Tied rows share a rank and are all kept, so a group can yield more than ``n`` rows.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(measure_col)))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def head(rows: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows in the given order, without a full sort."""
    return rows.orderBy(*order_by).limit(count)


def tail(rows: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the last ``count`` rows in the given order, sorted ascending."""
    return rows.orderBy(*map(F.desc, order_by)).limit(count).orderBy(*order_by)


def get_head_and_tail(
    rows: DataFrame, order_by: Sequence[str], count: int = 5
) -> DataFrame:
    """Union :func:`head` and :func:`tail`, adding each row's ``side`` and ``position`` in it."""
    # Row numbers are assigned after the limit, so the window processes only the selected rows.
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    head_df, tail_df = (
        select_rows(rows, order_by, count).select(
            F.lit(side).alias("side"), position, "*"
        )
        for side, select_rows in (("head", head), ("tail", tail))
    )
    return head_df.unionByName(tail_df)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], sort_cols: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )
