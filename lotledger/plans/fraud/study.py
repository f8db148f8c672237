"""The end-to-end fraud study, and feature importances for its tree ensembles."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.numbers import nan_to_null
from lotledger.operators.classifiers import (
    Trainer,
    feature_importances,
    filter_valid_rows,
)
from lotledger.operators.columns import melt
from lotledger.operators.correlation import rank_by_correlation
from lotledger.operators.evaluation import OUTCOMES
from lotledger.operators.ranking import get_head_and_tail
from lotledger.operators.splitting import SEED, TRAIN, split_by_class
from lotledger.plans import job
from lotledger.plans.fraud.exploration import store_heatmap
from lotledger.plans.fraud.models import (
    EVALUATION_SCHEMA,
    compare_models,
    build_fraud_trainer,
    filter_split,
)
from lotledger.plans.fraud.transactions import (
    FEATURES,
    ID,
    LABEL_COLUMN,
    materialize_transactions,
)
from lotledger.session import run_concurrently, create_empty_df, create_local_df
from lotledger.sources.folders import resolve_output_folder
from lotledger.sources.stored import replace_table

TEST_SIZE_COLUMNS = ("test_rows", "test_frauds")


def confusion_matrices(metrics: DataFrame) -> DataFrame:
    """Unpivot each model's outcome counts into the four cells of its confusion matrix."""
    cells = melt(
        metrics, OUTCOMES, keep=["model"], value="row_count", value_type="bigint"
    )
    return cells.selectExpr(
        "model",
        "int(column_index DIV 2) AS true_label",
        "column_index % 2 AS predicted_label",
        "row_count",
    )


@job
def fraud_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Preview the transactions, correlate features with fraud, and evaluate all four classifiers.

    ``data_dir`` may also be a single plain CSV file of any size. The preview, heatmap, metrics and
    confusion matrices are written as tables and returned as one long-format DataFrame. Models are
    fitted only if the training set contains both classes.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/fraud_study"
    payments = materialize_transactions(spark, data_dir)

    def evaluate_and_write_metrics() -> DataFrame:
        split_df, trainer = _build_split_and_trainer(payments, seed)
        metrics = create_empty_df(spark, EVALUATION_SCHEMA)
        if trainer.has_both_classes:
            metrics = compare_models(trainer, split_df)
        metrics = replace_table(metrics, f"{folder}/model_scores")
        replace_table(confusion_matrices(metrics), f"{folder}/confusion_matrices")
        return metrics

    metrics, preview, heatmap = run_concurrently(
        spark,
        evaluate_and_write_metrics,
        partial(replace_table, get_head_and_tail(payments, [ID]), f"{folder}/preview"),
        partial(store_heatmap, payments, folder),
    )
    melted_metrics = melt(metrics, metrics.columns[1:], keep=["model"])
    is_test_size = f"column_name IN {TEST_SIZE_COLUMNS}"
    sections = [
        melt(preview, [*FEATURES, LABEL_COLUMN], keep=["side", ID]).select(
            "side",
            F.col(ID).cast("string"),
            "column_name",
            nan_to_null("value"),
            F.lit(None),
        ),
        heatmap.selectExpr("'heatmap'", "row_name", "column_name", "r", "NULL"),
        melted_metrics.selectExpr(
            "'models'",
            "model",
            "column_name",
            f"IF({is_test_size}, value, NULL)",
            f"IF({is_test_size}, NULL, value)",
        ),
    ]
    report = reduce(DataFrame.union, sections)
    return report.toDF("section", "row_name", "column_name", "value", "score")


@job
def fraud_feature_importance(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Rank features by their importance in the random forest and the gradient-boosted trees.

    Also reports each feature's correlation with fraud, which does not capture feature
    interactions. All importances are 0 unless the training set contains both classes.
    """
    payments = materialize_transactions(spark, data_dir)
    _, trainer = _build_split_and_trainer(payments, seed)
    columns = []
    model_importances = [dict.fromkeys(FEATURES, 0.0)] * 2
    if trainer.has_both_classes:
        models = trainer.together(Trainer.random_forest, Trainer.boosted_trees)
        model_importances = [feature_importances(model, FEATURES) for model in models]
    for importances in model_importances:
        ranked = sorted(sorted(FEATURES), key=importances.get, reverse=True)
        columns += [importances.values(), [ranked.index(name) + 1 for name in FEATURES]]
    importance_df = create_local_df(
        spark,
        zip(FEATURES, *columns),
        "feature string, forest_importance double, forest_rank int, "
        "boosted_importance double, boosted_rank int",
    )
    correlations = rank_by_correlation(payments, FEATURES, LABEL_COLUMN)
    return importance_df.join(
        correlations.selectExpr("column_name AS feature", "r"), "feature"
    )


def _build_split_and_trainer(
    payments: DataFrame, seed: int
) -> tuple[DataFrame, Trainer]:
    split_df = split_by_class(
        filter_valid_rows(payments, FEATURES, LABEL_COLUMN),
        LABEL_COLUMN,
        [ID],
        seed=seed,
    )
    return split_df, build_fraud_trainer(filter_split(split_df, TRAIN), seed=seed)
