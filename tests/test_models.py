import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from lotledger.operators import classifiers
from lotledger.operators.classifiers import Trainer
from lotledger.plans.fraud import exploration, models, study
from lotledger.plans.fraud.transactions import FEATURES, read_feed
from lotledger.sources.models import load_model
from lotledger.sources.stored import StoredTable, VersionedFolder
from lotledger.streaming.payments import stream_fraud_scoring
from tests.helpers import (
    add_file,
    get_physical_plan,
    read_rows,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
)

COLUMNS = list(FEATURES)


def payments(data_dir, table="card_transactions"):
    pdf = pd.DataFrame(read_rows(data_dir, table))
    return pdf.drop_duplicates("id").set_index("id").sort_index()


def filter_valid_rows(pdf):
    return pdf[np.isfinite(pdf[COLUMNS]).all(axis=1) & pdf["class"].isin([0, 1])]


def collect_by_id(df):
    return df.toPandas().set_index("id").sort_index()


def f1(labels, predictions):
    return 2 * (labels * predictions).sum() / (labels.sum() + predictions.sum())


class ReferenceLogisticRegression:
    """Reference model that minimizes L2-regularized, class-balanced log loss by Newton's method."""

    def __init__(self, train_pdf):
        features = train_pdf[COLUMNS]
        labels = train_pdf["class"].to_numpy(int)
        self.mean = features.mean()
        self.scale = features.std(ddof=0).where(features.nunique() > 1, 1.0)
        design = self._design(train_pdf)
        weights = len(labels) / (2 * np.bincount(labels))[labels]
        penalty = np.diag([1.0] * len(COLUMNS) + [0.0])
        self.terms = np.zeros(len(penalty))
        for _ in range(50):
            probs = self.probability(train_pdf)
            gradient = design.T @ (weights * (probs - labels)) + penalty @ self.terms
            hessian = design.T * (weights * probs * (1 - probs)) @ design + penalty
            self.terms -= np.linalg.solve(hessian, gradient)

    def probability(self, pdf):
        return 1 / (1 + np.exp(-self._design(pdf) @ self.terms))

    def _design(self, pdf):
        return (
            ((pdf[COLUMNS] - self.mean) / self.scale).assign(intercept=1.0).to_numpy()
        )


@pytest.mark.parametrize(
    ("job", "least_f1"),
    [
        (models.fraud_logistic_regression, 0.6),
        (models.fraud_decision_tree, 0.45),
        (models.fraud_random_forest, 0.65),
        (models.fraud_boosted_trees, 0.55),
    ],
)
def test_model_meets_minimum_f1_on_test_split(spark, sample_dir, job, least_f1):
    predictions = collect_by_id(job(spark, sample_dir))
    valid_pdf = filter_valid_rows(payments(sample_dir))
    assert predictions["class"].to_dict() == valid_pdf["class"].to_dict()
    assert predictions.fraud_probability.between(0, 1).all()
    assert (predictions.prediction == (predictions.fraud_probability > 0.5)).all()
    feature_groups = valid_pdf.join(predictions.fraud_probability).groupby(COLUMNS)
    assert feature_groups.fraud_probability.nunique().max() == 1
    test_pdf = predictions[predictions.split == "test"]
    assert len(test_pdf) == math.ceil(len(valid_pdf) / 5)
    assert f1(test_pdf["class"], test_pdf.prediction) >= least_f1


def test_logistic_regression_fits_on_training_split_only(spark, data_dir):
    predictions = collect_by_id(models.fraud_logistic_regression(spark, data_dir))
    valid_pdf = filter_valid_rows(payments(data_dir))
    reference = ReferenceLogisticRegression(valid_pdf[predictions.split == "train"])
    expected = reference.probability(valid_pdf)
    assert predictions.fraud_probability.to_numpy() == pytest.approx(expected, abs=1e-4)


def test_confusion_matrix_and_threshold_sweep_use_test_split(spark, awkward_dir):
    test_pdf = collect_by_id(models.fraud_decision_tree(spark, awkward_dir)).query(
        "split == 'test'"
    )

    def confusion_counts(predictions):
        outcomes = list(zip(test_pdf["class"], predictions))
        return [
            outcomes.count((label, predicted))
            for label in (0, 1)
            for predicted in (0, 1)
        ]

    matrix_df = models.model_confusion_matrix(spark, awkward_dir, "decision_tree")
    assert [
        count for _, _, count in collect_sorted_rows(matrix_df)
    ] == confusion_counts(test_pdf.prediction)
    sweep_df = models.model_threshold_sweep(spark, awkward_dir, "decision_tree")
    assert collect_sorted_rows(sweep_df, "threshold", "tn", "fp", "fn", "tp") == [
        (threshold, *confusion_counts(test_pdf.fraud_probability >= threshold))
        for threshold in sorted(set(test_pdf.fraud_probability))
    ]


def test_odds_ratios_match_reference_model(spark, data_dir):
    reference = ReferenceLogisticRegression(filter_valid_rows(payments(data_dir)))
    terms = models.logistic_odds_ratios(spark, data_dir).toPandas()
    assert list(terms.term) == [*COLUMNS, "intercept"]
    assert terms.odds_ratio.to_numpy() == pytest.approx(
        np.exp(reference.terms), rel=1e-5
    )
    assert list(terms.feature_mean[:-1]) == pytest.approx(list(reference.mean))
    assert list(terms.feature_scale[:-1]) == pytest.approx(list(reference.scale))


def test_refit_matches_fit_from_scratch_and_retains_previous_version(
    spark, data_dir, output_dir
):
    old_pdf = filter_valid_rows(payments(data_dir))
    new_pdf = pd.concat([old_pdf, filter_valid_rows(payments(data_dir, "card_feed"))])
    comparison = models.refit_with_feed(spark, data_dir, output_dir).toPandas()
    for pdf, ratios in (
        (old_pdf, comparison.old_odds_ratio),
        (new_pdf, comparison.new_odds_ratio),
    ):
        assert ratios.to_numpy() == pytest.approx(
            np.exp(ReferenceLogisticRegression(pdf).terms), rel=1e-5
        )
    assert set(zip(comparison.old_rows, comparison.new_rows)) == {
        (len(old_pdf), len(new_pdf))
    }
    path = models.get_model_path(output_dir, "logistic_regression")
    assert len(VersionedFolder(spark, path).versions()) == 2
    latest_model = load_model(spark, path).stages[-1]
    assert math.exp(latest_model.intercept) == comparison.new_odds_ratio.iloc[-1]


def test_jobs_handle_single_class_training_data(spark, small_dir, tmp_path):
    non_fraud_rows = [
        row for row in read_rows(small_dir, "card_transactions") if row["class"] == 0
    ]
    data_dir = add_file(tmp_path, "card_transactions", non_fraud_rows)
    fraud_rows = [row | {"class": 1} for row in read_rows(small_dir, "card_feed")]
    add_file(tmp_path, "card_feed", fraud_rows)
    assert models.logistic_odds_ratios(spark, data_dir).isEmpty()
    comparison = models.refit_with_feed(spark, data_dir).toPandas()
    assert (
        comparison.old_odds_ratio.isna().all()
        and comparison.new_odds_ratio.notna().all()
    )
    assert set(
        collect_sorted_rows(models.fraud_decision_tree(spark, data_dir), "prediction")
    ) == {(0,)}
    assert study.fraud_study_run(spark, data_dir).where("section = 'models'").isEmpty()
    ranked = collect_sorted_rows(
        study.fraud_feature_importance(spark, data_dir).drop("r")
    )
    assert ranked == [(name, 0, n, 0, n) for n, name in enumerate(sorted(COLUMNS), 1)]


def test_streaming_scores_match_reference_model(spark, data_dir):
    feed = payments(data_dir, "card_feed")
    scores = collect_by_id(stream_fraud_scoring(spark, data_dir))
    is_complete = np.isfinite(feed[COLUMNS]).all(axis=1)
    assert scores.scored.to_dict() == is_complete.to_dict()
    assert (
        scores[~is_complete][["fraud_probability", "prediction"]].isna().all(axis=None)
    )
    expected = ReferenceLogisticRegression(
        filter_valid_rows(payments(data_dir))
    ).probability(feed[is_complete])
    assert scores.fraud_probability[is_complete].to_numpy() == pytest.approx(
        expected, abs=1e-5
    )


def test_loaded_forest_scores_match_freshly_fitted_forest(
    spark, sample_dir, output_dir
):
    scores_df = models.score_card_feed(spark, sample_dir, output_dir)
    repartitioned_df = models.load_valid_transactions(spark, sample_dir).repartition(3)
    model = models.build_fraud_trainer(repartitioned_df).random_forest()
    expected_df = models.score_payments(model, read_feed(spark, sample_dir))
    assert collect_sorted_rows(scores_df) == collect_sorted_rows(
        expected_df, *scores_df.columns
    )
    labelled_pdf = (
        collect_by_id(scores_df)
        .join(payments(sample_dir, "card_feed")["class"])
        .dropna()
    )
    assert f1(labelled_pdf["class"], labelled_pdf.prediction) >= 0.6

    models.score_card_feed(spark, sample_dir, output_dir)
    model_folder = VersionedFolder(
        spark, models.get_model_path(output_dir, "random_forest")
    )
    assert len(model_folder.versions()) == 1


def test_all_four_models_are_compared_on_same_split(spark, sample_dir):
    _, rows = run_sql("transactions_csv_ingest", sample_dir)
    valid_count = sum(None not in row for row in rows)
    with recorded_plans() as plans:
        metrics = models.compare_fraud_models(spark, sample_dir)
    assert sum("_label" in plan for plan in plans) == 1
    assert get_physical_plan(metrics).count("FileScan parquet [file_id") == 1
    metrics = metrics.toPandas()
    assert list(metrics.model) == list(models.MODELS)
    assert (
        set(metrics.test_rows) == {math.ceil(valid_count / 5)}
        and metrics.test_frauds.nunique() == 1
    )
    assert (
        metrics.eval("tn + fp + fn + tp == test_rows and tp + fn == test_frauds")
    ).all()
    assert metrics.fraud_f1.min() >= 0.4


def test_seeded_training_is_deterministic_across_core_counts(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(classifiers, "MIN_TASK_ROWS", 400)
    valid_df = models.load_valid_transactions(spark, sample_dir)
    probabilities = []
    fit_funcs = [
        partial(fit, trees=3) for fit in (Trainer.random_forest, Trainer.boosted_trees)
    ]
    for cores in (2, 5):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        trainer = models.build_fraud_trainer(valid_df.repartition(cores))
        fitted_models = trainer.together(Trainer.decision_tree, *fit_funcs)
        scored_dfs = (models.score_payments(model, valid_df) for model in fitted_models)
        probabilities.append(
            np.concatenate([collect_by_id(df).fraud_probability for df in scored_dfs])
        )
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-9)


def test_fraud_study_runs_from_single_csv_file(spark, sample_dir, tmp_path, output_dir):
    pdf = payments(sample_dir)
    pdf.rename(columns=str.title).to_csv(tmp_path / "payments.csv")
    report = study.fraud_study_run(
        spark, f"{tmp_path}/payments.csv", output_dir
    ).toPandas()

    def pivot_section(name, values="value"):
        rows = report[report.section == name]
        return rows.pivot(index="row_name", columns="column_name", values=values)

    for side, rows in (("head", pdf.head()), ("tail", pdf.tail())):
        np.testing.assert_equal(
            pivot_section(side).loc[map(str, rows.index), rows.columns].values, rows
        )
    top_columns = pdf.corr()["class"].nlargest(15).index
    np.testing.assert_allclose(
        pivot_section("heatmap").loc[top_columns, top_columns], pdf[top_columns].corr()
    )
    test_size = math.ceil(len(filter_valid_rows(pdf)) / 5)
    assert list(pivot_section("models").test_rows) == [test_size] * 4
    assert pivot_section("models", "score").fraud_f1.min() >= 0.4
    assert len(report) == 2 * 5 * 30 + 15 * 15 + 4 * 9
    assert (report.value.isna() | report.score.isna()).all()
    matrices_df = StoredTable(
        spark, f"{output_dir}/fraud_study/confusion_matrices"
    ).read()
    false_positives = collect_sorted_rows(
        matrices_df.where("predicted_label > true_label"), "model", "row_count"
    )
    assert dict(false_positives) == pivot_section("models", "score").fp.to_dict()


def test_heatmap_falls_back_to_transactions_without_uploads(spark, small_dir, tmp_path):
    pdf = payments(small_dir)
    pdf.to_csv(tmp_path / "card_transactions.csv")
    heatmap_df = exploration.fraud_correlation_heatmap(spark, str(tmp_path)).where(
        "row_rank = 1"
    )
    expected = pdf.corr()["class"].nlargest(15).to_dict()
    assert dict(collect_sorted_rows(heatmap_df, "column_name", "r")) == pytest.approx(
        expected
    )


def test_feature_importance_favors_features_correlated_with_fraud(spark, sample_dir):
    actual = (
        study.fraud_feature_importance(spark, sample_dir)
        .toPandas()
        .set_index("feature")
    )
    correlations = payments(sample_dir).corr()["class"][actual.index]
    np.testing.assert_allclose(actual.r, correlations)
    for model in ("forest", "boosted"):
        importances = actual[f"{model}_importance"]
        ranks = actual[f"{model}_rank"].sort_values()
        assert (
            list(ranks) == list(range(1, 30))
            and importances[ranks.index].is_monotonic_decreasing
        )
        assert (
            importances.sum() == pytest.approx(1)
            and importances["v28"] == 0
            and ranks["v3"] <= 3
        )
        assert importances[correlations.abs().nlargest(10).index].sum() >= 0.4


def test_top_features_are_selected_by_signed_correlation_on_training_split(
    spark, sample_dir
):
    split = collect_by_id(models.fraud_logistic_regression(spark, sample_dir)).split
    train_pdf = filter_valid_rows(payments(sample_dir))[split == "train"]
    top_features = train_pdf.corr()["class"][COLUMNS].nlargest(14).index
    full, reduced = (
        models.top_feature_model(spark, sample_dir).orderBy("model").collect()
    )
    assert (full.feature_count, reduced.features) == (
        29,
        ",".join(sorted(top_features)),
    )
    assert full.fraud_f1 >= 0.6 and reduced.fraud_f1 >= 0.45


def test_training_on_empty_input_raises(spark):
    empty_df = spark.createDataFrame([], "key long, x double, label int")
    with pytest.raises(ValueError, match="no rows to train on"):
        Trainer(empty_df, ["x"], "label", ["key"]).logistic_regression()
