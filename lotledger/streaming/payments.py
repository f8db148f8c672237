"""Streaming fraud scores and monitoring metrics that count each card payment exactly once.

Payments can arrive days late or be duplicated. A watermark would drop late data, and without one
the ``dropDuplicates`` state would grow unbounded. Processed IDs are therefore stored in a ledger
table partitioned by event day. Duplicates share the same event day, so each micro-batch only needs
to read the partitions for the days it contains.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.correlation import (
    MOMENTS_SCHEMA,
    merge_moments,
    pearson_r,
    compute_target_moments,
)
from lotledger.operators.evaluation import (
    OUTCOMES,
    outcome_counts,
    with_classification_metrics,
)
from lotledger.plans import job
from lotledger.plans.fraud.models import (
    SCORE_COLUMNS,
    score_payments,
    load_or_fit_model,
)
from lotledger.plans.fraud.transactions import (
    FEATURES,
    FEED_TABLE,
    ID,
    LABEL_COLUMN,
    SCORE_PREFIX,
)
from lotledger.session import create_empty_df
from lotledger.sources import folders
from lotledger.sources.stored import StoredTable
from lotledger.streaming.runner import (
    MAX_FILES_PER_BATCH,
    process_available,
    read_stream,
)

DAY_COLUMN = "event_day"
DAILY_COUNTS = ("payment_count", "unconfirmed_count", *OUTCOMES)
SCORES_SCHEMA = "id bigint, scored boolean, fraud_probability double, prediction int"


def stream_payments(
    spark: SparkSession, data_dir: str, max_files_per_batch: int
) -> DataFrame:
    """Read the card feed as a stream and add the ``event_day`` column."""
    feed_df = read_stream(spark, data_dir, FEED_TABLE, max_files_per_batch)
    return feed_df.withColumn(DAY_COLUMN, F.col("event_time").cast("date"))


def deduplicate_payments(batch_df: DataFrame, ledger_path: str) -> DataFrame:
    """Deduplicate the batch by ID and drop payments already in the table at ``ledger_path``."""
    spark = batch_df.sparkSession
    deduped_df = batch_df.dropDuplicates([ID])
    partitions = {
        path.rpartition("=")[2]: path
        for path in folders.glob_paths(spark, f"{ledger_path}/{DAY_COLUMN}=*")
    }
    if not partitions:
        return deduped_df
    batch_days = batch_df.select(F.col(DAY_COLUMN).cast("string")).distinct().collect()
    paths = [partitions[day] for (day,) in batch_days if day in partitions]
    if not paths:
        return deduped_df
    return deduped_df.join(
        spark.read.schema(f"{ID} bigint").parquet(*paths), ID, "left_anti"
    )


def record_payments(payments_df: DataFrame, ledger_path: str) -> None:
    """Append payments to ``ledger_path``, rebalancing by day to limit small files and skew."""
    payments_df.hint("rebalance", DAY_COLUMN).write.mode("append").partitionBy(
        DAY_COLUMN
    ).parquet(ledger_path)


def maintain_aggregates(
    payments_df: DataFrame,
    job_dir: str,
    schema: str,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally update an aggregate table with ``update_fn(aggregates_df, new_payments_df)``."""
    aggregates_table = StoredTable(
        payments_df.sparkSession, f"{job_dir}/figures", schema
    )
    ledger_path = f"{job_dir}/counted_payments"

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_payments_df = deduplicate_payments(batch_df, ledger_path)
        # Write order matters: a batch that fails between the writes is still counted once on retry.
        aggregates_table.replace(
            update_fn(aggregates_table.read(), new_payments_df), batch_label
        )
        record_payments(new_payments_df.select(ID, DAY_COLUMN), ledger_path)

    process_available(payments_df, job_dir, process_batch)
    return aggregates_table.read()


def aggregate_daily_counts(payments_df: DataFrame, is_flagged: Column) -> DataFrame:
    """Aggregate ``DAILY_COUNTS`` by day, using ``is_flagged`` as the fraud prediction."""
    label = F.col(LABEL_COLUMN)
    return payments_df.groupBy(DAY_COLUMN).agg(
        F.count("*").alias("payment_count"),
        (F.count("*") - F.count_if(label.isin(0, 1))).alias("unconfirmed_count"),
        *outcome_counts(label, is_flagged.eqNullSafe(True)),
    )


@job
def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming payments with a saved logistic regression model.

    By default, the job fits a model on its first run and reuses it. If ``model_dir`` is set, e.g.
    to the output directory of ``refit_with_feed``, each run loads the latest model from there.
    """
    job_dir = f"{folders.resolve_output_folder(spark, output_dir)}/live_scores"
    model = load_or_fit_model(
        spark, data_dir, model_dir or job_dir, "logistic_regression"
    )
    scores_path = f"{job_dir}/scores"

    def process_batch(batch_df: DataFrame, _batch_label: str) -> None:
        scored_df = score_payments(model, deduplicate_payments(batch_df, scores_path))
        record_payments(scored_df.select(ID, *SCORE_COLUMNS, DAY_COLUMN), scores_path)

    payments_df = stream_payments(spark, data_dir, max_files_per_batch).select(
        ID, DAY_COLUMN, *FEATURES
    )
    process_available(payments_df, job_dir, process_batch)
    if not folders.glob_paths(spark, scores_path):
        return create_empty_df(spark, SCORES_SCHEMA)
    return spark.read.schema(SCORES_SCHEMA).parquet(scores_path).drop(DAY_COLUMN)


@job
def stream_daily_fraud_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    signal: str = "v3",
    threshold: float = -2.0,
) -> DataFrame:
    """Track daily classification metrics for the fraud rule ``signal < threshold``."""

    def update_counts(counts_df: DataFrame, new_payments_df: DataFrame) -> DataFrame:
        combined_df = counts_df.unionByName(
            aggregate_daily_counts(new_payments_df, F.col(signal) < threshold)
        )
        return combined_df.groupBy(DAY_COLUMN).agg(
            *(F.sum(name).alias(name) for name in DAILY_COUNTS)
        )

    payments_df = stream_payments(spark, data_dir, max_files_per_batch).select(
        ID, DAY_COLUMN, signal, LABEL_COLUMN
    )
    job_dir = f"{folders.resolve_output_folder(spark, output_dir)}/live_daily_metrics"
    schema = ", ".join(
        [f"{DAY_COLUMN} date", *(f"{name} bigint" for name in DAILY_COUNTS)]
    )
    return with_classification_metrics(
        maintain_aggregates(payments_df, job_dir, schema, update_counts), SCORE_PREFIX
    )


@job
def stream_target_correlation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each feature's correlation with confirmed fraud to monitor drift."""

    def update_moments(moments_df: DataFrame, new_payments_df: DataFrame) -> DataFrame:
        combined_df = moments_df.unionByName(
            compute_target_moments(new_payments_df, FEATURES, LABEL_COLUMN)
        )
        return merge_moments(combined_df, ["column_name"])

    payments_df = stream_payments(spark, data_dir, max_files_per_batch)
    job_dir = f"{folders.resolve_output_folder(spark, output_dir)}/live_correlation"
    moments_df = maintain_aggregates(
        payments_df, job_dir, f"column_name string, {MOMENTS_SCHEMA}", update_moments
    )
    return moments_df.select(
        F.col("column_name").alias("feature"), "pair_count", pearson_r()
    )
