"""Exact quantiles that, unlike ``percentile``, never collect a group's values in one task.

The quantile p of n sorted values is the value at 0-based position ``p * (n - 1)``, with linear
interpolation. It is computed from a histogram with cumulative counts.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.numbering import with_running_totals
from lotledger.session import create_local_df

# The sketch's rank error is at most n / SKETCH_ACCURACY. A bracket extends BRACKET_MARGIN * n ranks
# on each side, leaving at least ten ranks of slack when n >= MIN_ROWS_FOR_BRACKETING.
SKETCH_ACCURACY = 1_000
BRACKET_MARGIN = 0.002
MIN_ROWS_FOR_BRACKETING = 10_000


def compute_exact_summary(
    df: DataFrame, group_col: str, quantiles: Mapping[str, float], *aggregates: Column
) -> DataFrame:
    """Compute exact named quantiles of ``value``, and other aggregates, for a few large groups.

    ``group_col`` is a low-cardinality int column, such as the index of a melted column. Null
    values are ignored.

    The first pass uses approximate percentiles to bracket each quantile narrowly. The second clamps
    values outside the brackets to a bracket bound, which preserves the quantiles and lets map-side
    aggregation combine nearly all rows. Only the remaining rows are shuffled and ranked.
    """
    bound_probabilities = [
        min(max(probability + margin, 0.0), 1.0)
        for probability in sorted(quantiles.values())
        for margin in (-BRACKET_MARGIN, BRACKET_MARGIN)
    ]
    value = F.col("value")
    sketch_df = df.groupBy(group_col).agg(
        F.count(value).alias("_size"),
        F.percentile_approx(value, bound_probabilities, SKETCH_ACCURACY).alias(
            "_edges"
        ),
        *aggregates,
    )
    # Collect one row per group. Its offset is the number of values in all preceding groups.
    sketch_rows = sorted(sketch_df.collect())
    offsets = accumulate((row["_size"] for row in sketch_rows), initial=0)
    summary_df = create_local_df(
        df.sparkSession,
        [(*row, offset) for row, offset in zip(sketch_rows, offsets)],
        f"{sketch_df.schema.toDDL()}, _start bigint",
    )

    bounds = F.col("_edges")
    clamped = F.when(F.col("_size") < MIN_ROWS_FOR_BRACKETING, value)
    for index in range(0, len(bound_probabilities), 2):
        clamped = clamped.when(
            value <= bounds[index + 1], F.greatest(value, bounds[index])
        )
    bracketed_df = df.dropna(subset="value").join(F.broadcast(summary_df), group_col)
    clamped = clamped.otherwise(F.element_at(bounds, -1))
    clamp_side = (
        F.when(value < clamped, -1)
        .when(value > clamped, 1)
        .otherwise(0)
        .alias("_moved")
    )
    histogram_df = bracketed_df.groupBy(
        group_col, clamped.alias("value"), clamp_side
    ).count()
    ranked_df = with_running_totals(
        histogram_df, [group_col, "value", "_moved"], ["count"]
    )

    running_count = F.col("running_count") - F.col("_start")
    validated_value = value
    for probability in quantiles.values():
        position = (F.col("_size") - 1) * probability
        is_quantile_bin = (running_count > F.floor(position)) & (
            running_count - F.col("count") <= F.ceil(position)
        )
        bracket_error = F.raise_error("The sketch's bracket misses an exact quantile")
        validated_value = F.when(
            is_quantile_bin & (F.col("_moved") != 0), bracket_error
        ).otherwise(validated_value)
    ranked_df = ranked_df.join(F.broadcast(summary_df), group_col).withColumn(
        "value", validated_value
    )
    quantiles_df = ranked_df.groupBy(group_col).agg(
        *_interpolate_quantiles(quantiles, running_count, F.col("_size"))
    )
    return summary_df.drop("_size", "_edges", "_start").join(
        quantiles_df, group_col, "left"
    )


def quantiles_by_group(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``row_count``, ``value_count`` and exact named quantiles of ``value`` per group.

    Intended for low-cardinality values, such as day counts, where a group's histogram stays small
    regardless of its row count. Null values contribute only to ``row_count``.
    """
    histogram_df = df.groupBy(*keys, "value").agg(
        F.count("*").alias("rows"), F.count("value").alias("count")
    )
    window = Window.partitionBy(*keys)
    ranked_df = histogram_df.withColumns(
        {
            "running": F.sum("count").over(window.orderBy("value")),
            "size": F.sum("count").over(window),
        }
    )
    return ranked_df.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("count").alias("value_count"),
        *_interpolate_quantiles(quantiles, F.col("running"), F.col("size")),
    )


def _interpolate_quantiles(
    quantiles: Mapping[str, float], running_count: Column, size: Column
) -> list[Column]:
    """Build quantile aggregates over a histogram, given the running count up to each ``value``."""

    def value_at(position: Column) -> Column:
        return F.min(F.when(running_count > position, F.col("value"))).cast("double")

    columns = []
    for name, probability in quantiles.items():
        position = (size - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        columns.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
    return columns
