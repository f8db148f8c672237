"""Classifier evaluation: confusion matrices, metrics and threshold sweeps.

Metrics cover the positive class only. MLlib's evaluators average over the classes, which
overstates performance when positives are rare.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import is_finite
from lotledger.operators.numbering import with_running_totals

OUTCOMES = ("tn", "fp", "fn", "tp")


def outcome_counts(label: Column, prediction: Column) -> list[Column]:
    """Build counts for ``OUTCOMES``, ignoring null predictions and labels other than 0 or 1."""
    conditions = [
        (label == actual) & (prediction == flag)
        for actual in (0, 1)
        for flag in (False, True)
    ]
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(OUTCOMES, conditions)
    ]


def with_classification_metrics(counts_df: DataFrame, prefix: str = "") -> DataFrame:
    """Add precision, recall and F1 to rows of ``OUTCOMES``. A zero denominator gives 0."""
    fp, fn, tp = F.col("fp"), F.col("fn"), F.col("tp")
    ratios = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return counts_df.withColumns(
        {
            prefix + name: F.zeroifnull(F.try_divide(*ratio))
            for name, ratio in ratios.items()
        }
    )


def compute_confusion_matrix(
    df: DataFrame, label: Column, prediction: Column
) -> DataFrame:
    """Count rows for every ``(true_label, predicted_label)`` pair, including zero counts.

    The labels are the union of true and predicted values. The full matrix is built after
    aggregation, so its cost depends only on the number of labels.
    """
    label_cols = ["true_label", "predicted_label"]
    counts_df = (
        df.select(label, prediction)
        .toDF(*label_cols)
        .dropna()
        .groupBy(label_cols)
        .count()
    )
    matrix_df = counts_df.agg(
        F.array_sort(F.array_union(*map(F.collect_set, label_cols))).alias("labels"),
        F.map_from_entries(
            F.collect_list(F.struct(F.array(label_cols), "count"))
        ).alias("counts"),
    )
    for label_col in label_cols:
        matrix_df = matrix_df.withColumn(label_col, F.explode("labels"))
    count = F.zeroifnull(F.try_element_at("counts", F.array(label_cols)))
    return matrix_df.select(*label_cols, count.alias("row_count"))


def sweep_thresholds(df: DataFrame, score: Column, label: Column) -> DataFrame:
    """Compute ``OUTCOMES`` for ``score <= threshold`` at each distinct finite score."""
    valid_df = df.filter(is_finite(score) & label.isin(0, 1))
    # Adding zero normalizes -0.0 to 0.0.
    counts_df = valid_df.groupBy((score + 0.0).alias("threshold")).agg(
        F.count_if(label == 0).alias("negatives"),
        F.count_if(label == 1).alias("positives"),
    )
    return with_running_totals(
        counts_df, ["threshold"], ["negatives", "positives"]
    ).select(
        "threshold",
        (F.col("total_negatives") - F.col("running_negatives")).alias("tn"),
        F.col("running_negatives").alias("fp"),
        (F.col("total_positives") - F.col("running_positives")).alias("fn"),
        F.col("running_positives").alias("tp"),
    )
