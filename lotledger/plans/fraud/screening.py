"""Rule-based fraud screening, evaluated on labelled payments as a baseline for the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.numbers import finite_or_null, nan_to_null
from lotledger.operators.columns import melt, restore_column_names
from lotledger.operators.evaluation import (
    OUTCOMES,
    compute_confusion_matrix,
    outcome_counts,
    sweep_thresholds,
    with_classification_metrics,
)
from lotledger.plans import job
from lotledger.plans.fraud.transactions import (
    LABEL_COLUMN,
    MEASURE_COLUMNS,
    SCORE_PREFIX,
    read_transactions,
)


@job
def screening_rule_metrics(
    spark: SparkSession, data_dir: str, cutoff: float = 2.0
) -> DataFrame:
    """Evaluate two rules per measure: flag values above ``cutoff``, or below ``-cutoff``."""
    melted = melt(
        read_transactions(spark, data_dir), MEASURE_COLUMNS, keep=[LABEL_COLUMN]
    )
    value = finite_or_null(F.col("value"))
    rules = {"high": value > cutoff, "low": value < -cutoff}
    by_feature = melted.groupBy("column_index").agg(
        *(
            F.struct(outcome_counts(F.col(LABEL_COLUMN), rule)).alias(name)
            for name, rule in rules.items()
        )
    )
    by_rule = restore_column_names(by_feature, MEASURE_COLUMNS, {}).unpivot(
        "column_name", [*rules], "direction", "n"
    )
    count_columns = (F.zeroifnull(F.col("n")[name]).alias(name) for name in OUTCOMES)
    counts = by_rule.select(
        F.col("column_name").alias("feature"), "direction", *count_columns
    )
    return with_classification_metrics(counts, SCORE_PREFIX)


@job
def confusion_matrix(
    spark: SparkSession, data_dir: str, cutoff: float = 1.0
) -> DataFrame:
    """Compute the confusion matrix for the rule ``v2 > cutoff AND v3 < -cutoff``."""
    is_flagged = (nan_to_null("v2") > cutoff) & (F.col("v3") < -cutoff)
    prediction = F.when(is_flagged, 1).otherwise(0)
    return compute_confusion_matrix(
        read_transactions(spark, data_dir), F.col(LABEL_COLUMN), prediction
    )


@job
def threshold_sweep(
    spark: SparkSession, data_dir: str, signal: str = "v3"
) -> DataFrame:
    """Compute precision, recall and F1 per threshold of a feature whose low values suggest fraud."""
    counts = sweep_thresholds(
        read_transactions(spark, data_dir), F.col(signal), F.col(LABEL_COLUMN)
    )
    return with_classification_metrics(counts, SCORE_PREFIX)
