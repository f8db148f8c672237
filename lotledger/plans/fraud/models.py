"""Train fraud classifiers, evaluate them on held-out payments, and score new payments.

Scaling, class weights and feature selection are always computed from training rows only.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.classifiers import (
    Trainer,
    odds_ratios,
    predict,
    predict_with_models,
    filter_valid_rows,
)
from lotledger.operators.correlation import rank_by_correlation
from lotledger.operators.evaluation import (
    compute_confusion_matrix,
    outcome_counts,
    sweep_thresholds,
    with_classification_metrics,
)
from lotledger.operators.partitions import repartition_if_few_splits
from lotledger.operators.splitting import SEED, TEST, TRAIN, split_by_class
from lotledger.plans import job
from lotledger.plans.fraud.exploration import HEATMAP_SIZE
from lotledger.plans.fraud.transactions import (
    FEATURES,
    ID,
    LABEL_COLUMN,
    SCORE_PREFIX,
    read_feed,
    read_transactions,
    read_uploads_or_transactions,
)
from lotledger.session import run_concurrently, create_local_df
from lotledger.sources.folders import materialize, resolve_output_folder
from lotledger.sources.models import has_model, load_model, save_model
from lotledger.sources.stored import replace_table

MODELS = {
    "logistic_regression": Trainer.logistic_regression,
    "decision_tree": Trainer.decision_tree,
    "random_forest": Trainer.random_forest,
    "boosted_trees": Trainer.boosted_trees,
}
SCORE_COLUMNS = ("scored", "fraud_probability", "prediction")
EVALUATION_SCHEMA = """
    model string, test_rows bigint, test_frauds bigint, tn bigint, fp bigint, fn bigint, tp bigint,
    fraud_precision double, fraud_recall double, fraud_f1 double
"""


def load_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled payments that have no missing features."""
    return filter_valid_rows(read_transactions(spark, data_dir), FEATURES, LABEL_COLUMN)


def build_fraud_trainer(
    payments: DataFrame, features: Sequence[str] = FEATURES, seed: int = SEED
) -> Trainer:
    """Build a trainer for valid payments. The id and label are never used as features."""
    return Trainer(payments, features, LABEL_COLUMN, [ID], seed)


def score_payments(
    model: PipelineModel, payments: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Score payments with a fitted model, adding ``SCORE_COLUMNS``."""
    return predict(model, payments, features).withColumnRenamed(
        "probability", "fraud_probability"
    )


def filter_split(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the training or test rows of a split dataset."""
    return split_df.filter(F.col("split") == split_name)


def evaluate_models(
    models: Mapping[str, PipelineModel],
    split_df: DataFrame,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return one ``EVALUATION_SCHEMA`` row per model, computed in one pass over the test set."""
    label = F.col(LABEL_COLUMN)
    test_counts = F.count("*").alias("test_rows"), F.count_if(label == 1).alias(
        "test_frauds"
    )
    evaluations = (
        F.struct(
            F.lit(name).alias("model"),
            *test_counts,
            *outcome_counts(label, F.col(name) == 1),
        )
        for name in models
    )
    counts = predict_with_models(models, filter_split(split_df, TEST), features).agg(
        F.array(*evaluations)
    )
    return with_classification_metrics(
        counts.toDF("verdicts").select(F.inline("verdicts")), SCORE_PREFIX
    )


def compare_models(trainer: Trainer, split_df: DataFrame) -> DataFrame:
    """Fit every model in ``MODELS`` and evaluate it on the test set."""
    return evaluate_models(
        dict(zip(MODELS, trainer.together(*MODELS.values()))), split_df
    )


def fit_and_score_payments(
    payments: DataFrame, model: str, seed: int = SEED
) -> DataFrame:
    """Split valid payments, fit one of ``MODELS`` on the training set, and score both sets."""
    split_df = split_by_class(payments, LABEL_COLUMN, [ID], seed=seed)
    fitted_model = MODELS[model](
        build_fraud_trainer(filter_split(split_df, TRAIN), seed=seed)
    )
    scored = score_payments(fitted_model, repartition_if_few_splits(split_df))
    return scored.select(ID, LABEL_COLUMN, "split", "fraud_probability", "prediction")


def get_model_path(output_dir: str, model: str) -> str:
    """Return the directory that holds the saved versions of one of ``MODELS``."""
    return f"{output_dir}/models/{model}"


def load_or_fit_model(
    spark: SparkSession, data_dir: str, output_dir: str, model: str
) -> PipelineModel:
    """Load the latest model version. If none exists, fit and save one on all labelled payments."""
    path = get_model_path(output_dir, model)
    if not has_model(spark, path):
        save_model(
            spark,
            MODELS[model](
                build_fraud_trainer(load_valid_transactions(spark, data_dir))
            ),
            path,
        )
    return load_model(spark, path)


@job
def fraud_logistic_regression(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Fit a logistic regression on the training set and score all valid payments."""
    return fit_and_score_payments(
        load_valid_transactions(spark, data_dir), "logistic_regression", seed
    )


@job
def fraud_decision_tree(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Fit a decision tree on the training set and score all valid payments."""
    return fit_and_score_payments(
        load_valid_transactions(spark, data_dir), "decision_tree", seed
    )


@job
def fraud_random_forest(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Fit a random forest on the training set and score all valid payments."""
    return fit_and_score_payments(
        load_valid_transactions(spark, data_dir), "random_forest", seed
    )


@job
def fraud_boosted_trees(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Fit gradient-boosted trees on the training set and score all valid payments."""
    return fit_and_score_payments(
        load_valid_transactions(spark, data_dir), "boosted_trees", seed
    )


@job
def model_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    model: str = "logistic_regression",
    seed: int = SEED,
) -> DataFrame:
    """Fit a model and return its test-set confusion matrix, one row per heatmap cell."""
    test_df = filter_split(
        fit_and_score_payments(load_valid_transactions(spark, data_dir), model, seed),
        TEST,
    )
    return compute_confusion_matrix(test_df, F.col(LABEL_COLUMN), F.col("prediction"))


@job
def model_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    model: str = "logistic_regression",
    seed: int = SEED,
) -> DataFrame:
    """Compute test-set metrics at each minimum fraud probability, for threshold tuning."""
    test_df = filter_split(
        fit_and_score_payments(load_valid_transactions(spark, data_dir), model, seed),
        TEST,
    )
    counts = sweep_thresholds(test_df, -F.col("fraud_probability"), F.col(LABEL_COLUMN))
    return with_classification_metrics(
        counts.withColumn("threshold", F.abs("threshold")), SCORE_PREFIX
    )


@job
def compare_fraud_models(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Fit all four classifiers on the same split of the uploaded CSV files and compare metrics.

    If ``data_dir`` has no uploads, falls back to the transactions, which may be one large CSV file.
    """
    payments, keys = read_uploads_or_transactions(spark, data_dir)
    valid_df = filter_valid_rows(materialize(payments), FEATURES, LABEL_COLUMN)
    split_df = split_by_class(valid_df, LABEL_COLUMN, keys, seed=seed)
    return compare_models(
        Trainer(filter_split(split_df, TRAIN), FEATURES, LABEL_COLUMN, keys, seed),
        split_df,
    )


@job
def top_feature_model(
    spark: SparkSession, data_dir: str, top: int = HEATMAP_SIZE - 1, seed: int = SEED
) -> DataFrame:
    """Compare a logistic regression on all features with one on only the heatmap's features.

    The heatmap ranks by signed correlation, so it omits features negatively correlated with fraud.
    """
    split_df = split_by_class(
        load_valid_transactions(spark, data_dir), LABEL_COLUMN, [ID], seed=seed
    )
    train_df = filter_split(split_df, TRAIN)

    def fit_and_evaluate(name: str, features: Sequence[str]) -> DataFrame:
        model = build_fraud_trainer(train_df, features, seed).logistic_regression()
        metrics = evaluate_models({name: model}, split_df, features)
        return metrics.select(
            "model",
            F.lit(",".join(sorted(features))).alias("features"),
            F.lit(len(features)).alias("feature_count"),
            *metrics.columns[1:],
        )

    def evaluate_top_features() -> DataFrame:
        top_features = rank_by_correlation(train_df, FEATURES, LABEL_COLUMN).take(top)
        return fit_and_evaluate(
            "top_features", [row.column_name for row in top_features]
        )

    full, reduced = run_concurrently(
        spark,
        partial(fit_and_evaluate, "all_features", FEATURES),
        evaluate_top_features,
    )
    return full.unionByName(reduced).drop("fraud_precision", "fraud_recall")


@job
def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all labelled payments and report each feature's odds ratio.

    The result is empty unless both classes are present.
    """
    trainer = build_fraud_trainer(load_valid_transactions(spark, data_dir))
    terms = []
    if trainer.has_both_classes:
        ratios = odds_ratios(trainer.logistic_regression(), FEATURES)
        terms = [
            (name, ratios[name], mean, scale) for name, mean, scale in trainer.scales
        ]
        terms.append(("intercept", ratios["intercept"], None, None))
    return create_local_df(
        spark,
        terms,
        "term string, odds_ratio double, feature_mean double, feature_scale double",
    )


@job
def refit_with_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the logistic regression with labelled feed payments added, and compare odds ratios.

    Saves the refitted model as a new version. If no version exists, the baseline is saved first.
    No model is fitted on a dataset that is missing a class, and its odds ratios are null.
    """
    baseline = load_valid_transactions(spark, data_dir).select(
        ID, *FEATURES, LABEL_COLUMN
    )
    labelled_feed = filter_valid_rows(
        read_feed(spark, data_dir), FEATURES, LABEL_COLUMN
    ).select(baseline.columns)

    def fit(payments: DataFrame) -> tuple[PipelineModel | None, int]:
        trainer = build_fraud_trainer(payments)
        model = trainer.logistic_regression() if trainer.has_both_classes else None
        return model, trainer.row_count

    results = run_concurrently(
        spark, partial(fit, baseline), partial(fit, baseline.union(labelled_feed))
    )
    models, row_counts = zip(*results)
    path = get_model_path(
        resolve_output_folder(spark, output_dir), "logistic_regression"
    )
    models_to_save = models[1:] if has_model(spark, path) else models
    for model in filter(None, models_to_save):
        save_model(spark, model, path)
    old_ratios, new_ratios = (
        odds_ratios(model, FEATURES) if model else {} for model in models
    )
    return create_local_df(
        spark,
        [
            (term, old_ratios.get(term), new_ratios.get(term), *row_counts)
            for term in (*FEATURES, "intercept")
        ],
        "term string, old_odds_ratio double, new_odds_ratio double, old_rows long, new_rows long",
    )


@job
def score_card_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new payments with the saved random forest, training it first if none exists."""
    folder = resolve_output_folder(spark, output_dir)
    model = load_or_fit_model(spark, data_dir, folder, "random_forest")
    scores = score_payments(model, read_feed(spark, data_dir)).select(
        ID, *SCORE_COLUMNS
    )
    return replace_table(scores, f"{folder}/card_feed_scores")
