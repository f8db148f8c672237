"""Four MLlib classifiers for a rare positive class, each fitted together with its preprocessing.

Training rows must have a label of 0 or 1 and finite features; see :func:`filter_valid_rows`.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import quoted
from lotledger.operators.partitions import has_few_splits
from lotledger.operators.scaling import fit_scales, build_scaling_stage
from lotledger.operators.splitting import SEED
from lotledger.session import run_concurrently
from lotledger.sources.folders import checkpoint

# Each tree level runs as a separate job. Scheduling overhead dominates for tasks with fewer rows
# than this, and very large tasks are hard to cache.
MIN_TASK_ROWS = 5_000
MAX_TASK_ROWS = 1_000_000
TRAINING_TASKS = 8
# Maximum number of node IDs (one per row per tree) that a random forest task may cache.
MAX_TASK_NODE_IDS = 10_000_000

# Tells MLlib that there are two classes, even if the data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_VECTOR_COLUMNS = {False: "_raw", True: "_scaled"}
_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "weightCol": "_weight",
}


def all_finite(features: Sequence[str]) -> Column:
    """Return a predicate that is true when every feature is finite. It is never null."""
    condition = " AND ".join(
        f"abs({quoted(name)}) < double('infinity')" for name in features
    )
    return F.expr(f"({condition}) IS TRUE")


def filter_valid_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Keep rows with a binary label and finite features, for training or evaluation."""
    return df.filter(F.col(label).isin(0, 1) & all_finite(features))


def balanced_class_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return weights that give each non-empty class the same total and average 1 per row."""
    non_empty = {label: count for label, count in class_counts.items() if count}
    return {
        label: sum(class_counts.values()) / (len(non_empty) * count)
        for label, count in non_empty.items()
    }


class Trainer:
    """Fits models on one training set, computing class counts and scaling statistics only once.

    ``keys`` identify the rows and determine their partitioning and sort order. Seeded sampling in
    the tree models depends on both, so this makes models reproducible across storage layouts. The
    data is split into ``tasks`` partitions, adjusted to respect the per-task row limits above.
    Like the seed, the partition count affects the model, so it never depends on cluster size.
    """

    def __init__(
        self,
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
        keys: Sequence[str],
        seed: int = SEED,
        tasks: int = TRAINING_TASKS,
    ):
        self.training = train_df
        self.features = list(features)
        self.label = label
        self.keys = list(keys)
        self.seed = seed
        self.tasks = tasks
        counts_df = train_df.agg(
            *(F.count_if(F.col(label) == value) for value in (0, 1))
        )
        class_counts, self.scales = run_concurrently(
            train_df.sparkSession,
            counts_df.first,
            partial(fit_scales, train_df, features),
        )
        self.sizes = dict(enumerate(class_counts))
        self.row_count = sum(class_counts)
        self.has_both_classes = all(class_counts)
        self._shared: DataFrame | None = None

    def together(
        self, *fit_fns: Callable[["Trainer"], PipelineModel]
    ) -> list[PipelineModel]:
        """Run several training methods concurrently on one checkpoint of the training data."""
        self._shared = self._examples(self._arranged(), False, True)
        return run_concurrently(
            self.training.sparkSession, *(partial(fit, self) for fit in fit_fns)
        )

    def logistic_regression(self, max_iterations: int = 1000) -> PipelineModel:
        """Fit a class-balanced logistic regression on standardized features.

        Minimizes the summed weighted log loss plus an L2 penalty of half the sum of squared
        coefficients, excluding the intercept. MLlib averages the loss, so the penalty is divided
        by the total weight, which is the row count.
        """
        estimator = LogisticRegression(
            maxIter=max_iterations,
            regParam=1 / max(self.row_count, 1),
            standardization=False,
            tol=1e-10,
            **_COLUMN_PARAMS,
        )
        # This fit doesn't depend on row order, so repartition only if parallelism is too low.
        df = self._arranged(10) if has_few_splits(self.training) else self.training
        return self._fit(estimator, df, balanced_class_weights(self.sizes), scaled=True)

    def decision_tree(self, max_bins: int = 64) -> PipelineModel:
        """Fit a class-balanced Gini tree on standardized features, up to MLlib's maximum depth."""
        estimator = DecisionTreeClassifier(
            impurity="gini",
            maxDepth=30,
            maxBins=max_bins,
            seed=self.seed,
            **_COLUMN_PARAMS,
        )
        return self._fit(
            estimator, self._arranged(), balanced_class_weights(self.sizes), scaled=True
        )

    def random_forest(self, trees: int = 100, depth: int = 10) -> PipelineModel:
        """Fit unscaled, unweighted Gini trees on bootstrap samples, with at least two rows per leaf.

        Caching node IDs saves time, but nearly triples a task's input at each level. Large tasks
        therefore traverse the trees instead, which produces the same forest.
        """
        rows_per_task = self.row_count / self._task_count()
        estimator = RandomForestClassifier(
            numTrees=trees,
            maxDepth=depth,
            minInstancesPerNode=2,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=rows_per_task * trees <= MAX_TASK_NODE_IDS,
            seed=self.seed,
            **_COLUMN_PARAMS,
        )
        return self._fit(estimator, self._arranged(), {}, scaled=False)

    def boosted_trees(
        self,
        trees: int = 100,
        depth: int = 6,
        learning_rate: float = 0.3,
        min_leaf_rows: int = 10,
    ) -> PipelineModel:
        """Fit gradient-boosted trees on standardized features.

        Positives are weighted by the negative-to-positive ratio. MLlib doesn't regularize the
        values of small leaves, so a minimum leaf size limits overfitting.
        """
        estimator = GBTClassifier(
            maxIter=trees,
            maxDepth=depth,
            stepSize=learning_rate,
            minInstancesPerNode=min_leaf_rows,
            seed=self.seed,
            **_COLUMN_PARAMS,
        )
        weights = {1: self.sizes[0] / self.sizes[1]} if all(self.sizes.values()) else {}
        return self._fit(estimator, self._arranged(), weights, scaled=True)

    def _fit(
        self,
        estimator: Estimator,
        df: DataFrame,
        weights: Mapping[int, float],
        scaled: bool,
    ) -> PipelineModel:
        examples_df = (
            self._examples(df, scaled) if self._shared is None else self._shared
        )
        weight = F.when(F.col("_label") == 1, weights.get(1, 1.0)).otherwise(
            weights.get(0, 1.0)
        )
        weighted_df = examples_df.select(
            F.col(_VECTOR_COLUMNS[scaled]).alias("_features"),
            "_label",
            weight.alias("_weight"),
        )
        return PipelineModel(
            [*self._stages(scaled, "_features"), estimator.fit(weighted_df)]
        )

    def _examples(self, df: DataFrame, *scaled_flags: bool) -> DataFrame:
        """Build and checkpoint the label with the raw feature vector, the scaled one, or both."""
        if not self.row_count:
            raise ValueError("There are no rows to train on")
        for scaled in scaled_flags:
            df = PipelineModel(self._stages(scaled, _VECTOR_COLUMNS[scaled])).transform(
                df
            )
        label = (
            F.col(self.label)
            .cast("double")
            .alias("_label", metadata=_BINARY_LABEL_METADATA)
        )
        # Checkpoint because MLlib rereads its input and sends the lineage with each of its many jobs.
        return checkpoint(
            df.select(*(_VECTOR_COLUMNS[scaled] for scaled in scaled_flags), label)
        )

    def _stages(self, scaled: bool, output: str) -> list[Transformer]:
        input_cols = (
            [f"_scaled_{n}" for n in range(len(self.features))]
            if scaled
            else self.features
        )
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol=output, handleInvalid="keep"
        )
        return (
            [build_scaling_stage(self.scales, input_cols), assembler]
            if scaled
            else [assembler]
        )

    def _task_count(self, min_rows_factor: int = 1) -> int:
        preferred_tasks = min(
            self.tasks, math.ceil(self.row_count / (min_rows_factor * MIN_TASK_ROWS))
        )
        return max(preferred_tasks, math.ceil(self.row_count / MAX_TASK_ROWS), 1)

    def _arranged(self, min_rows_factor: int = 1) -> DataFrame:
        tasks = self._task_count(min_rows_factor)
        return self.training.repartition(tasks, *self.keys).sortWithinPartitions(
            *self.keys
        )


def predict(model: PipelineModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``scored``, the positive-class ``probability`` and the ``prediction``.

    Rows with a missing feature are kept but not scored; their probability and prediction are null.
    """
    probability = F.when(F.col("scored"), vector_to_array(F.col("probability"))[1])
    return model.transform(df.withColumn("scored", all_finite(features))).select(
        *map(quoted, df.columns),
        "scored",
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("prediction"),
    )


def predict_with_models(
    models: Mapping[str, PipelineModel], df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a prediction column named after each model, in a single pass over the data."""
    for name, model in models.items():
        predictions_df = predict(model, df, features).drop("scored", "probability")
        df = predictions_df.withColumnRenamed("prediction", name)
    return df


def feature_importances(
    trees: PipelineModel, features: Sequence[str]
) -> dict[str, float]:
    """Return each feature's share of a tree model's total impurity reduction."""
    return dict(zip(features, trees.stages[-1].featureImportances.toArray().tolist()))


def odds_ratios(model: PipelineModel, features: Sequence[str]) -> dict[str, float]:
    """Return each feature's odds ratio per standard deviation, and the odds at the feature means."""
    lr_model = model.stages[-1]
    terms = {
        **dict(zip(features, lr_model.coefficients.toArray())),
        "intercept": lr_model.intercept,
    }
    return {term: math.exp(coefficient) for term, coefficient in terms.items()}
