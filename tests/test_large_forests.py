import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from lotledger.operators import classifiers
from lotledger.operators.classifiers import Trainer
from lotledger.plans.fraud import models, study
from lotledger.plans.fraud.transactions import FEATURES
from tests.helpers import add_file, assert_same_rows


@pytest.fixture
def payments_dir(tmp_path):
    # Synthetic payments, labelled as fraud when the first feature is positive.
    samples = (
        np.random.default_rng(0).normal(size=(200, len(FEATURES))).round().tolist()
    )
    rows = [
        {
            "id": n,
            "event_time": n,
            **dict(zip(FEATURES, values)),
            "class": int(values[0] > 0),
        }
        for n, values in enumerate(samples)
    ]
    add_file(tmp_path, "card_feed", rows[150:])
    return add_file(tmp_path, "card_transactions", rows[:150])


def describe_trees(forest):
    return forest.toDebugString.splitlines()[1:]


@pytest.mark.parametrize(
    ("tasks", "trees", "cached"), [(1, 100, False), (2, 100, True), (1, 10, True)]
)
def test_caches_node_ids_only_for_tasks_with_few_rows_or_trees(
    spark, tasks, trees, cached
):
    df = spark.range(110_000).selectExpr(
        "id", "double(id % 7) AS x", "int(id % 7 = 0) AS label"
    )
    model = Trainer(df, ["x"], "label", ["id"], tasks=tasks).random_forest(
        trees, depth=1
    )
    assert model.stages[-1].getCacheNodeIds() is cached


@pytest.mark.parametrize(
    "job",
    [
        models.score_card_feed,
        models.fraud_random_forest,
        study.fraud_study_run,
        study.fraud_feature_importance,
    ],
)
def test_results_match_with_and_without_node_id_cache(
    spark, payments_dir, monkeypatch, job
):
    forests = []
    original_fit = RandomForestClassifier.fit

    def recording_fit(estimator, df):
        forests.append(original_fit(estimator, df))
        return forests[-1]

    monkeypatch.setattr(RandomForestClassifier, "fit", recording_fit)
    expected = job(spark, payments_dir).collect()
    monkeypatch.setattr(classifiers, "MAX_TASK_NODE_IDS", 1_000)
    assert_same_rows(job(spark, payments_dir).collect(), expected)
    cached, uncached = forests
    assert cached.getCacheNodeIds() and not uncached.getCacheNodeIds()
    assert describe_trees(uncached) == describe_trees(cached)
    assert (
        uncached.getNumTrees == 100 and max(tree.depth for tree in uncached.trees) > 2
    )
