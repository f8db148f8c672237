"""Global row numbers and running totals without a single-partition window.

Each partition computes local values and adds an offset for the preceding partitions. Partitions
are materialized first, so a retried task sees the same rows that were counted. Only one subtotal
per partition is collected to the driver.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.numbers import literal_array
from lotledger.operators.partitions import get_parallelism
from lotledger.sources.folders import checkpoint, materialize

_MONOTONIC_ID_COL = "_slot"
_PARTITION_COL = "_part"
# monotonically_increasing_id uses this many low bits for the row index, the rest for partition id.
_ROW_BITS = 33


def with_row_numbers(df: DataFrame, output_col: str, first: int = 1) -> DataFrame:
    """Add consecutive row numbers from ``first``, in arbitrary order and without a shuffle."""
    return _assign_consecutive_ids(
        materialize(_with_monotonic_id(df)), output_col, first
    )


def with_sorted_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and number them from 1. The sort order is preserved on write."""
    return _assign_consecutive_ids(
        checkpoint(_with_monotonic_id(df.orderBy(*order_by))), output_col, 1
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """For each integer column in ``count_cols``, add ``running_<name>`` and ``total_<name>``.

    The running total includes the current row. ``order_by`` must be a unique key, as it is after
    grouping by it; this also keeps the range partitions balanced.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    checkpointed_df = checkpoint(
        partitioned_df.withColumn(_PARTITION_COL, F.spark_partition_id())
    )
    subtotals = (
        checkpointed_df.groupBy(_PARTITION_COL)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .collect()
    )
    window = (
        Window.partitionBy(_PARTITION_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_cols = {}
    for name in count_cols:
        partition_totals = {row[_PARTITION_COL]: row[name] or 0 for row in subtotals}
        local_sum = F.sum(F.zeroifnull(name)).over(window)
        total_cols[f"running_{name}"] = (
            _partition_offset(partition_totals, F.col(_PARTITION_COL)) + local_sum
        )
        total_cols[f"total_{name}"] = F.lit(sum(partition_totals.values())).cast(
            "bigint"
        )
    # Partition by id, since the window's hash partitioning would give some tasks several ranges.
    num_partitions = max(
        [get_parallelism(df), *(row[_PARTITION_COL] + 1 for row in subtotals)]
    )
    return (
        checkpointed_df.repartitionById(num_partitions, _PARTITION_COL)
        .withColumns(total_cols)
        .drop(_PARTITION_COL)
    )


def _with_monotonic_id(df: DataFrame) -> DataFrame:
    return df.withColumn(_MONOTONIC_ID_COL, F.monotonically_increasing_id())


def _assign_consecutive_ids(
    materialized_df: DataFrame, output_col: str, first: int
) -> DataFrame:
    partition_id = F.shiftright(_MONOTONIC_ID_COL, _ROW_BITS).cast("int")
    row_counts = dict(materialized_df.groupBy(partition_id).count().collect())
    row_id = (
        _partition_offset(row_counts, partition_id)
        + F.col(_MONOTONIC_ID_COL).bitwiseAND(2**_ROW_BITS - 1)
        + first
    )
    return materialized_df.select(row_id.alias(output_col), "*").drop(_MONOTONIC_ID_COL)


def _partition_offset(
    partition_totals: Mapping[int, int], partition_id: Column
) -> Column:
    ordered_totals = (
        partition_totals.get(index, 0)
        for index in range(max(partition_totals, default=0))
    )
    return F.get(
        literal_array(list(accumulate(ordered_totals, initial=0)), "bigint"),
        partition_id,
    )
