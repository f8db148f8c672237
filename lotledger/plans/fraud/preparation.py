"""Preprocess payments for training: train/test split, class weights and feature scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.scaling import fit_scales, standardize
from lotledger.operators.splitting import (
    SEED,
    TEST_FRACTION,
    compute_class_quotas,
    split_by_class,
)
from lotledger.plans import job
from lotledger.plans.fraud.transactions import (
    FEATURES,
    ID,
    LABEL_COLUMN,
    read_feed,
    read_transactions,
)
from lotledger.sources.folders import resolve_output_folder
from lotledger.sources.stored import replace_table


@job
def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write a train/test split stratified by class, and return each id's assignment.

    The sets are written as the ``split=train`` and ``split=test`` partitions of one table.
    """
    split_df = split_by_class(
        read_transactions(spark, data_dir), LABEL_COLUMN, [ID], test_share, seed
    )
    path = f"{resolve_output_folder(spark, output_dir)}/split_transactions"
    return replace_table(split_df, path, partition_by=["split"]).select(
        ID, LABEL_COLUMN, "split"
    )


@job
def class_weights(
    spark: SparkSession, data_dir: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Return train and test row counts per class, with weights that correct class imbalance.

    ``balanced_weight`` balances all classes. ``boost_weight`` scales only fraud, to match the total
    weight of legitimate payments. Both depend only on class counts, not on which rows are sampled.
    """
    quotas = compute_class_quotas(
        read_transactions(spark, data_dir), LABEL_COLUMN, test_share
    )
    label = F.col("label")
    class_size = F.col("train_rows")
    totals = quotas.agg(
        F.sum(class_size),
        F.count_if(class_size > 0),
        F.sum(F.when(label == 0, class_size)),
    ).first()
    total_rows, num_classes, legitimate_rows = (F.lit(total or 0) for total in totals)
    return quotas.select(
        label.alias(LABEL_COLUMN),
        "train_rows",
        "test_rows",
        F.try_divide(total_rows, num_classes * class_size).alias("balanced_weight"),
        F.when(label == 1, F.try_divide(legitimate_rows, class_size))
        .otherwise(1.0)
        .alias("boost_weight"),
    )


@job
def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize labelled and new payments using statistics from the labelled payments."""
    train_df = read_transactions(spark, data_dir)
    columns = [ID, *FEATURES, LABEL_COLUMN]
    combined = train_df.select(F.lit("train").alias("dataset"), *columns).unionByName(
        read_feed(spark, data_dir).select(F.lit("feed").alias("dataset"), *columns)
    )
    return standardize(combined, fit_scales(train_df, FEATURES))
