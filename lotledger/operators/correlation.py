"""Pearson correlation over the rows where both values are finite.

Correlations are derived from *moments*: a column pair's count, means, centred sums of squares and
cross-products, and min/max values. Moments of disjoint partitions merge exactly, so they can be
computed per task or updated incrementally over a stream. The min/max values identify constant
columns, whose computed variance may be nonzero due to floating-point error.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.numbers import is_finite, literal_array, nan_to_null
from lotledger.functions.text import quoted
from lotledger.operators.columns import melt, restore_column_names
from lotledger.session import register_pickle_by_value

MOMENTS_SCHEMA = """
    pair_count bigint, mean_x double, mean_y double, sxx double, syy double, sxy double,
    min_x double, max_x double, min_y double, max_y double
"""

# Approximate number of values each task buffers before aggregating them.
CHUNK_VALUES = 4_000_000

register_pickle_by_value(__name__)


def moments(x: Column | str, y: Column | str) -> list[Column]:
    """Return aggregate expressions that compute the ``MOMENTS_SCHEMA`` fields for two columns."""
    both_finite = is_finite(x) & is_finite(y)
    x, y = (
        F.when(both_finite, F.col(c) if isinstance(c, str) else c).cast("double")
        for c in (x, y)
    )
    count = F.count(x)
    return [
        count.alias("pair_count"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        (F.var_pop(x) * count).alias("sxx"),
        (F.var_pop(y) * count).alias("syy"),
        (F.covar_pop(x, y) * count).alias("sxy"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.min(y).alias("min_y"),
        F.max(y).alias("max_y"),
    ]


def merge_moments(partial_moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments from disjoint sets of rows into one row per key."""
    count = F.col("pair_count")
    key_window = Window.partitionBy(*keys)

    def weighted_mean(mean_col: str) -> Column:
        return F.try_divide(
            F.sum(count * F.col(mean_col)).over(key_window),
            F.sum(count).over(key_window),
        )

    with_means_df = partial_moments_df.withColumns(
        {"all_x": weighted_mean("mean_x"), "all_y": weighted_mean("mean_y")}
    )
    dx = F.col("mean_x") - F.col("all_x")
    dy = F.col("mean_y") - F.col("all_y")
    return with_means_df.groupBy(*keys).agg(
        F.sum(count).alias("pair_count"),
        F.max("all_x").alias("mean_x"),
        F.max("all_y").alias("mean_y"),
        F.sum(F.col("sxx") + count * dx * dx).alias("sxx"),
        F.sum(F.col("syy") + count * dy * dy).alias("syy"),
        F.sum(F.col("sxy") + count * dx * dy).alias("sxy"),
        F.min("min_x").alias("min_x"),
        F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"),
        F.max("max_y").alias("max_y"),
    )


def pearson_r() -> Column:
    """Compute ``r`` from moments; null for fewer than two pairs or if either column is constant."""
    both_non_constant = (F.col("min_x") < F.col("max_x")) & (
        F.col("min_y") < F.col("max_y")
    )
    sxx, syy = F.col("sxx"), F.col("syy")
    # Separate square roots avoid overflow; the equality check makes self-correlation exactly 1.
    denominator = F.when(sxx == syy, sxx).otherwise(F.sqrt(sxx) * F.sqrt(syy))
    r = nan_to_null(F.when(both_non_constant, F.try_divide("sxy", denominator)))
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r).alias("r")


def compute_target_moments(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute the moments of each column with the target, one row per ``column_name``."""
    melted_df = melt(
        df.withColumn("_target", F.col(quoted(target))), columns, keep=["_target"]
    )
    moments_df = melted_df.groupBy("column_index").agg(*moments("value", "_target"))
    return restore_column_names(moments_df, columns, {"pair_count": 0})


def rank_by_correlation(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return each column's correlation with the target (``r``) and its rank (``position``).

    Ranking is by signed r, descending, so strong negative predictors rank low. Null correlations
    sort last, and ties are broken by column name.
    """
    correlations_df = compute_target_moments(df, columns, target).select(
        "column_name", "pair_count", pearson_r()
    )
    return correlations_df.withColumn(
        "position", _correlation_rank("r", "column_name")
    ).orderBy("position")


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(row_name, column_name, pair_count, r)`` for every ordered pair of columns.

    Each task computes partial moments for all pairs with a few matrix products, so the table is
    scanned once and input rows are neither shuffled nor exploded per column pair.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = [np.empty((len(columns), 0))]
        chunk_size = 0
        for batch in batches:
            if chunk_size >= CHUNK_VALUES:
                yield _compute_matrix_moments(np.hstack(chunk))
                chunk, chunk_size = [], 0
            chunk.append(
                np.stack([column.to_numpy(zero_copy_only=False) for column in batch])
            )
            chunk_size += chunk[-1].size
        yield _compute_matrix_moments(np.hstack(chunk))

    numeric_df = df.selectExpr(
        *(f"double({quoted(c)}) AS v{n}" for n, c in enumerate(columns))
    )
    partial_moments_df = numeric_df.mapInArrow(
        compute_partial_moments, f"i bigint, j bigint, {MOMENTS_SCHEMA}"
    )
    upper_triangle_df = merge_moments(partial_moments_df, ["i", "j"])
    symmetric_df = upper_triangle_df.withColumn(
        "row", F.explode(F.array_distinct(F.array("i", "j")))
    )
    return symmetric_df.select(
        _name(columns, "row").alias("row_name"),
        _name(columns, "i + j - row").alias("column_name"),
        "pair_count",
        pearson_r(),
    )


def top_correlation_cells(matrix_df: DataFrame, target: str, top_n: int) -> DataFrame:
    """Filter :func:`pairwise_correlation` output to the ``top_n`` columns by signed r with target.

    Adds ``row_rank`` and ``column_rank`` for use as heatmap coordinates.
    """
    for axis, other_axis in (("row", "column"), ("column", "row")):
        target_r = F.when(F.col(f"{other_axis}_name") == target, F.col("r"))
        matrix_df = matrix_df.withColumn(
            "_r", F.max(target_r).over(Window.partitionBy(f"{axis}_name"))
        )
        matrix_df = matrix_df.withColumn(
            f"{axis}_rank", _correlation_rank("_r", f"{axis}_name")
        )
    top_cells_df = matrix_df.filter(F.greatest("row_rank", "column_rank") <= top_n)
    rank_cols = ["row_rank", "column_rank"]
    return top_cells_df.select("row_name", "column_name", *rank_cols, "r").orderBy(
        rank_cols
    )


def _name(columns: Sequence[str], index: str) -> Column:
    return F.get(literal_array(columns, "string"), F.expr(index).cast("int"))


def _correlation_rank(r: str, name: str) -> Column:
    """Rank variables by r. The unpartitioned window scales with variable count, not input rows."""
    return F.dense_rank().over(Window.orderBy(F.desc_nulls_last(r), name))


def _compute_matrix_moments(values: np.ndarray) -> pa.RecordBatch:
    """Compute the moments of each pair i <= j from an array with one row per variable."""
    finite_mask = np.isfinite(values)
    values = np.where(finite_mask, values, np.nan)
    # Centre each variable on its median to avoid catastrophic cancellation when subtracting sums.
    medians = [
        np.median(row[valid]) if valid.any() else 0.0
        for row, valid in zip(values, finite_mask)
    ]
    centre = np.array(medians)[:, None]
    centred = np.where(finite_mask, values - centre, 0.0)
    weights = finite_mask.astype(float)

    # Entry [i, j] of each matrix describes variable i over observations where j is also finite.
    count = weights @ weights.T
    mean_offset = centred @ weights.T / np.maximum(count, 1)
    sum_squares = (centred * centred) @ weights.T - count * mean_offset * mean_offset
    sum_products = centred @ centred.T - count * mean_offset * mean_offset.T
    np.fill_diagonal(sum_products, sum_squares.diagonal())
    mean = centre + mean_offset
    minima = _pairwise_extrema(values, finite_mask, np.fmin)
    maxima = _pairwise_extrema(values, finite_mask, np.fmax)

    i, j = np.triu_indices(len(values))
    matrices = {
        "mean_x": mean,
        "mean_y": mean.T,
        "sxx": sum_squares,
        "syy": sum_squares.T,
        "sxy": sum_products,
    }
    matrices |= {"min_x": minima, "max_x": maxima, "min_y": minima.T, "max_y": maxima.T}
    arrays = {
        name: pa.array(m[i, j], mask=count[i, j] == 0) for name, m in matrices.items()
    }
    return pa.record_batch(
        {"i": i, "j": j, "pair_count": count[i, j].astype("int64"), **arrays}
    )


def _pairwise_extrema(
    values: np.ndarray, finite_mask: np.ndarray, reducer: np.ufunc
) -> np.ndarray:
    """Compute the min or max per pair. Only incomplete observations are rescanned per variable."""
    is_complete = finite_mask.all(axis=0)
    complete_extrema = reducer.reduce(values, axis=1, where=is_complete, initial=np.nan)
    incomplete_values = values[:, ~is_complete]
    incomplete_extrema = [
        reducer.reduce(incomplete_values, axis=1, where=valid, initial=np.nan)
        for valid in finite_mask[:, ~is_complete]
    ]
    return reducer(np.stack(incomplete_extrema, axis=1), complete_extrema[:, None])
