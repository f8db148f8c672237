"""Data profiling: table shape, missing values, candidate keys and distributions.

Null and NaN both count as missing. Every profile covers all its columns in the same passes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lotledger.functions.dates import epoch_seconds, from_epoch_seconds, parse_timestamp
from lotledger.functions.numbers import finite_or_null, literal_array
from lotledger.functions.text import quoted
from lotledger.operators.columns import melt, restore_column_names
from lotledger.operators.partitions import repartition_if_few_splits
from lotledger.operators.quantiles import compute_exact_summary
from lotledger.session import create_local_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def column_summary(rows: DataFrame) -> DataFrame:
    """Return each column's 1-based position, name, type and non-missing count, with table shape."""
    counts_sql = ", ".join(
        f"count({_nan_to_null_sql(name, dtype)})" for name, dtype in rows.dtypes
    )
    counts_df = rows.selectExpr(
        "count(*) AS row_count", f"array({counts_sql}) AS filled"
    )
    names, dtypes = zip(*rows.dtypes)
    return counts_df.select("row_count", F.posexplode("filled")).select(
        (F.col("pos") + 1).alias("position"),
        F.get(literal_array(names, "string"), "pos").alias("column_name"),
        F.get(literal_array(dtypes, "string"), "pos").alias("data_type"),
        F.col("col").alias("non_null_count"),
        "row_count",
        F.lit(len(names)).alias("column_count"),
    )


def count_missing_values(rows: DataFrame) -> DataFrame:
    """Return each column's position, name and missing count, with the table's row count."""
    missing_count = (F.col("row_count") - F.col("non_null_count")).alias(
        "missing_count"
    )
    return column_summary(rows).select(
        "position", "column_name", missing_count, "row_count"
    )


def rank_missing(rows: DataFrame) -> DataFrame:
    """Rank columns by missing count, descending. Ties share a rank."""
    # The unpartitioned window is safe: there is only one row per column.
    ranked_df = count_missing_values(rows).select(
        "column_name",
        "missing_count",
        F.try_divide("missing_count", "row_count").alias("missing_share"),
        F.rank().over(Window.orderBy(F.desc("missing_count"))).alias("missing_rank"),
    )
    return ranked_df.orderBy("missing_rank", "column_name")


def find_dense_columns(
    rows: DataFrame, max_missing: int, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`count_missing_values` for required columns and those within ``max_missing``.

    ``position`` is renumbered over the selected columns. The result is materialized eagerly.
    """
    counts_df = count_missing_values(rows)
    predicate = (F.col("missing_count") <= max_missing) | F.col("column_name").isin(
        *required_cols
    )
    selected_rows = sorted(counts_df.filter(predicate).collect())
    renumbered_rows = [
        (position, *row[1:]) for position, row in enumerate(selected_rows, 1)
    ]
    return create_local_df(rows.sparkSession, renumbered_rows, counts_df.schema.toDDL())


def uniqueness(rows: DataFrame) -> DataFrame:
    """Count distinct and duplicated values per column. Repeated missing values are duplicates."""
    # One struct field per type lets all columns share a shuffle without casting to string.
    field_by_type = {
        dtype: f"slot_{n}"
        for n, dtype in enumerate(dict.fromkeys(dict(rows.dtypes).values()))
    }

    def build_struct_sql(index: int, name: str, column_type: str) -> str:
        fields = (
            f"{_nan_to_null_sql(name, column_type) if dtype == column_type else f'CAST(NULL AS {dtype})'} AS {field}"
            for dtype, field in field_by_type.items()
        )
        return f"struct({index} AS column_index, {', '.join(fields)})"

    structs_sql = ", ".join(
        build_struct_sql(index, *column) for index, column in enumerate(rows.dtypes)
    )
    melted_df = repartition_if_few_splits(rows).selectExpr(
        f"inline(array({structs_sql}))"
    )
    num_duplicated = F.count_if(F.col("count") > 1)
    by_column = melted_df.groupBy(melted_df.columns).count().groupBy("column_index")
    summary_df = by_column.agg(
        (num_duplicated == 0).alias("is_unique"),
        F.count("*").alias("distinct_count"),
        num_duplicated.alias("repeated_values"),
        F.max("count").alias("max_occurrences"),
    )
    default_counts = dict.fromkeys(
        ["distinct_count", "repeated_values", "max_occurrences"], 0
    )
    return restore_column_names(
        summary_df, rows.columns, {"is_unique": True, **default_counts}
    )


def describe(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of the finite values.

    ``columns`` defaults to all numeric columns.
    """
    columns = columns or _get_numeric_columns(rows)
    summary_df = compute_exact_summary(
        _melt_finite_values(rows, columns),
        "column_index",
        QUARTILES,
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return restore_column_names(summary_df, columns, {"value_count": 0}).select(
        "column_name",
        "value_count",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_approximately(
    rows: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 0.0005
) -> DataFrame:
    """Compute exact count, min, max, and quartiles within ``rank_error * n`` ranks, in one pass."""
    columns = columns or _get_numeric_columns(rows)
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    by_column = _melt_finite_values(rows, columns).groupBy("column_index")
    summary_df = by_column.agg(
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        *(approx_quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("max_value"),
    )
    return restore_column_names(summary_df, columns, {"value_count": 0})


def describe_dates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string date columns: parse counts and the distribution of the parsed timestamps.

    The mean and the exact quartiles are rounded down to the second.
    """
    melted_df = melt(
        repartition_if_few_splits(rows), columns, value="text", value_type="string"
    )
    seconds_df = melted_df.withColumn("value", epoch_seconds(parse_timestamp("text")))
    # Sum as decimal: a double would lose second-level precision in a large sum.
    total = F.sum(F.col("value").cast("decimal(20,0)"))
    parsed_count = F.count("value")
    summary_df = compute_exact_summary(
        seconds_df,
        "column_index",
        QUARTILES,
        F.count_if(F.isnull("text")).alias("null_count"),
        parsed_count.alias("parsed_count"),
        (F.count("text") - parsed_count).alias("bad_count"),
        F.min("value").alias("earliest"),
        F.max("value").alias("latest"),
        F.when(parsed_count > 0, (total - F.pmod(total, parsed_count)) / parsed_count)
        .cast("bigint")
        .alias("mean"),
    )
    default_counts = dict.fromkeys(["null_count", "parsed_count", "bad_count"], 0)
    timestamp_cols = ["earliest", *QUARTILES, "latest", "mean"]
    return restore_column_names(summary_df, columns, default_counts).select(
        "column_name",
        *default_counts,
        *(from_epoch_seconds(F.col(name)).alias(name) for name in timestamp_cols),
    )


def find_frequent_values(rows: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return exact counts of values making up at least ``min_support`` of the non-null rows.

    A fixed-size sketch finds candidates and a second pass counts only those, so the long tail of
    rare values is never shuffled. Returns the column, ``row_count`` and ``total_rows``.
    """
    non_null_df = rows.select(column).dropna()
    candidates = non_null_df.freqItems([column], min_support / 2).first()[0]
    candidate = F.when(F.col(column).isin(candidates), F.col(column)).alias(column)
    counts_df = non_null_df.groupBy(candidate).agg(F.count("*").alias("row_count"))
    # The unpartitioned window is safe: one row per candidate, plus one for all other values.
    totals_df = counts_df.withColumn(
        "total_rows", F.sum("row_count").over(Window.partitionBy())
    )
    return totals_df.dropna().filter(
        F.col("row_count") / F.col("total_rows") >= min_support
    )


def _nan_to_null_sql(name: str, dtype: str) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    return (
        f"nanvl({quoted(name)}, NULL)" if dtype in ("float", "double") else quoted(name)
    )


def _get_numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def _melt_finite_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    melted_df = melt(repartition_if_few_splits(rows), columns)
    return melted_df.select(
        "column_index", finite_or_null(F.col("value")).alias("value")
    )
