"""Exploratory analysis of payment features: distributions, correlations, drift and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.numbers import nan_to_null
from lotledger.operators.columns import drop_columns, melt, restore_column_names
from lotledger.operators.correlation import (
    pairwise_correlation,
    rank_by_correlation,
    top_correlation_cells,
)
from lotledger.operators.profiling import describe_approximately
from lotledger.operators.scaling import fit_scales, standardize
from lotledger.plans import job
from lotledger.plans.fraud.transactions import (
    FEATURES,
    ID,
    LABEL_COLUMN,
    read_feed,
    read_transactions,
    read_uploads_or_transactions,
)
from lotledger.sources.folders import resolve_output_folder
from lotledger.sources.stored import replace_table

HEATMAP_SIZE = 15


def store_heatmap(
    payments: DataFrame, output_dir: str, size: int = HEATMAP_SIZE
) -> DataFrame:
    """Write heatmap cells for the columns most positively correlated with fraud, in one scan."""
    heatmap_df = top_correlation_cells(
        pairwise_correlation(payments, [*FEATURES, LABEL_COLUMN]), LABEL_COLUMN, size
    )
    return replace_table(heatmap_df, f"{output_dir}/fraud_correlation_heatmap")


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of transaction columns, using pairwise-complete rows."""
    variables_df = drop_columns(read_transactions(spark, data_dir), [ID])
    return pairwise_correlation(variables_df, variables_df.columns)


@job
def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the transaction columns, including the label, by signed correlation with fraud."""
    variables_df = drop_columns(read_transactions(spark, data_dir), [ID])
    return rank_by_correlation(variables_df, variables_df.columns, LABEL_COLUMN)


@job
def fraud_correlation_heatmap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = HEATMAP_SIZE,
) -> DataFrame:
    """Write heatmap cells for the upload columns most positively correlated with fraud.

    If the data folder has no uploads, fall back to the transactions, which may be one large CSV.
    """
    payments, _ = read_uploads_or_transactions(spark, data_dir)
    return store_heatmap(payments, resolve_output_folder(spark, output_dir), size)


@job
def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every feature in a single pass, with approximate quartiles."""
    summary_df = describe_approximately(read_transactions(spark, data_dir), FEATURES)
    return summary_df.withColumnRenamed("column_name", "feature")


@job
def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the new payments and the training data.

    The feed is standardized with statistics from the labelled payments. Without drift,
    ``mean_shift`` is near 0 and ``spread_ratio`` near 1.
    """
    scales = fit_scales(read_transactions(spark, data_dir), FEATURES)
    melted_df = melt(standardize(read_feed(spark, data_dir), scales), FEATURES)
    drift_df = melted_df.groupBy("column_index").agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_shift"),
        F.stddev_pop("value").alias("spread_ratio"),
    )
    summary_df = restore_column_names(drift_df, FEATURES, {"value_count": 0})
    return summary_df.withColumnRenamed("column_name", "feature")


@job
def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments that have identical features but different ids.

    Duplicates can leak across a train/test split and inflate test scores. ``labels_conflict``
    marks groups whose labels disagree.
    """
    by_features = read_transactions(spark, data_dir).groupBy(
        *map(nan_to_null, FEATURES)
    )
    aggregates = {
        "first_id": F.min(ID),
        "last_id": F.max(ID),
        "payment_count": F.count("*"),
        "fraud_count": F.count_if(F.col(LABEL_COLUMN) == 1),
        "labels_conflict": F.min(LABEL_COLUMN) != F.max(LABEL_COLUMN),
    }
    summary_df = by_features.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return summary_df.filter(F.col("payment_count") > 1).select(*aggregates)
