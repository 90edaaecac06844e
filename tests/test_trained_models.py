"""Tests that compare single-model queries on held-out cases with best-achievable baselines for the same features."""

import numpy as np
import pandas as pd
import pytest

from cohortspark.domain import MARKERS, NUMERIC_COLUMNS
from cohortspark.models.network import Network
from cohortspark.queries import sampling, training
from tests import brute_force
from tests.support import data_folder


@pytest.fixture(scope="module")
def cases(spark, learnable):
    return _split_cases(spark, learnable)


@pytest.fixture(scope="module", params=["one block", "many blocks"])
def cohort(request, spark, learnable, cases):
    """Return the data directory and cases for a single-block or multi-block dataset."""
    if request.param == "one block":
        return learnable, cases
    large_cohort = _split_cases(spark, data_folder("sf0.1"))
    assert (large_cohort.split == "train").sum() > 8 * Network().block_cases
    return data_folder("sf0.1"), large_cohort


def _split_cases(spark, data_dir) -> pd.DataFrame:
    split_pdf = sampling.train_val_test_split(spark, data_dir).toPandas()
    cases = brute_force.labelled_cases(data_dir).merge(
        split_pdf, on=["case_id", "label"]
    )
    return cases.assign(
        rate=brute_force.rate_scores(cases[cases.split == "train"], cases)
    )


def _collect_scored_cases(spark, learnable, cases, query) -> pd.DataFrame:
    result = query(spark, learnable).toPandas()
    scored = cases.merge(result, on=["case_id", "split", "label"], validate="1:1")
    assert len(scored) == len(cases) == len(result)
    return scored


@pytest.mark.parametrize(
    ("query", "auc_margin", "epochs", "calibration"),
    [
        (training.gbt, 0.02, None, "rate"),
        (training.mlp_baseline, 0.02, range(12, 401), "rate"),
        (training.mlp_l2_early_stop, 0.04, range(22, 601), None),
        (training.mlp_class_weighted, 0.04, range(22, 601), "balanced"),
        (training.mlp_interactions, 0.04, range(22, 601), "balanced"),
        (training.mlp_fixed_epochs, 0.02, [200], "rate"),
        (training.mlp_dropout, 0.02, range(21, 401), None),
        (training.mlp_dropout_weighted, 0.02, range(21, 401), "balanced"),
    ],
)
def test_marker_model_auc_is_comparable_to_mortality_rate_baseline(
    spark, cohort, query, auc_margin, epochs, calibration
):
    scored = _collect_scored_cases(spark, *cohort, query)
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]

    assert (
        brute_force.auc(test.label, test.score)
        >= brute_force.auc(test.label, test.rate) - auc_margin
    )
    assert (scored.groupby("pattern").score.nunique() == 1).all()
    assert (scored.prediction == (scored.score > 0.5)).all()
    if epochs:
        assert scored.epochs.nunique() == 1 and scored.epochs[0] in epochs
    if calibration == "rate":
        assert train.score.mean() == pytest.approx(train.label.mean(), abs=0.06)
    if calibration == "balanced":
        assert train.groupby("label").score.mean().mean() == pytest.approx(
            0.5, abs=0.06
        )
    if query is training.mlp_interactions:
        assert set(scored.n_features) == {
            sum(train[marker].nunique() for marker in MARKERS) + 5
        }


def test_numeric_mlp_outperforms_rate_and_logistic_baselines(spark, learnable, cases):
    scored = _collect_scored_cases(spark, learnable, cases, training.mlp_numeric)
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    auc = brute_force.auc(test.label, test.score)

    assert auc > brute_force.auc(test.label, test.rate) + 0.01
    assert auc > brute_force.auc(
        test.label, brute_force.logistic_scores(train, test, NUMERIC_COLUMNS)
    )
    assert train.score.mean() == pytest.approx(train.label.mean(), abs=0.06)
    assert scored.epochs.between(12, 400).all()


@pytest.mark.parametrize(
    ("query", "rate_margin"),
    [(training.mlp_numeric, 0.06), (training.gbt_numeric, 0.02)],
)
def test_numeric_models_are_comparable_to_regression_on_marker_combinations(
    spark, cohort, query, rate_margin
):
    scored = _collect_scored_cases(spark, *cohort, query)
    scored["best"] = brute_force.combination_scores(
        scored[scored.split == "train"], scored, NUMERIC_COLUMNS
    )
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]

    assert (
        brute_force.auc(test.label, test.score)
        >= brute_force.auc(test.label, test.best) - 0.025
    )
    assert (
        brute_force.log_loss(train.label, train.score)
        <= brute_force.log_loss(train.label, train.best) + 0.01
    )
    assert train.score.mean() == pytest.approx(train.label.mean(), abs=rate_margin)


def test_reloaded_models_reproduce_scores_for_full_cohort(spark, odd_tables):
    cohort = brute_force.read_cases(odd_tables)
    scored = cohort.merge(
        training.save_and_reload_models(spark, odd_tables).toPandas(), on="case_id"
    )
    logreg_pdf = scored[scored.model == "logreg"]
    expected = brute_force.logistic_scores(
        logreg_pdf[logreg_pdf.split == "train"].astype({"label": int}),
        logreg_pdf,
        NUMERIC_COLUMNS,
    )

    assert scored.groupby("model").size().to_dict() == dict.fromkeys(
        ["logreg", "gbt", "mlp"], len(cohort)
    )
    assert (scored.score_fitted == scored.score_loaded).all() and (
        scored.split.isna() == scored.label.isna()
    ).all()
    np.testing.assert_allclose(logreg_pdf.score_loaded, expected, rtol=1e-7)


def test_pipeline_fits_on_train_split_only(spark, learnable, cases):
    scored = _collect_scored_cases(spark, learnable, cases, training.fit_pipeline)
    expected = brute_force.logistic_scores(scored[scored.split == "train"], scored)
    np.testing.assert_allclose(scored.score, expected, rtol=1e-7)


def test_loss_curve_ends_at_early_stopping_epoch(spark, learnable, cases):
    curve = training.loss_curve(spark, learnable).toPandas().sort_values("epoch")
    no_improvement_counts = [0]
    for epoch in range(1, len(curve)):
        no_improvement_counts.append(
            0
            if curve.train_loss[epoch] <= curve.train_loss[:epoch].min() - 0.0001
            else no_improvement_counts[-1] + 1
        )
    train = cases[cases.split == "train"]

    assert list(curve.epoch) == list(range(1, len(curve) + 1))
    assert list(curve.stale) == no_improvement_counts
    assert no_improvement_counts.index(11) == len(no_improvement_counts) - 1
    assert curve.train_loss.iloc[-1] == pytest.approx(
        brute_force.log_loss(train.label, train.rate), abs=0.02
    )


def test_training_history_ends_with_final_model_metrics(spark, learnable, cases):
    history = (
        training.training_history(spark, learnable)
        .toPandas()
        .set_index(["epoch", "split"])
    )
    scored = _collect_scored_cases(spark, learnable, cases, training.mlp_fixed_epochs)

    assert sorted(history.index) == [
        (epoch, split) for epoch in range(1, 201) for split in ("train", "val")
    ]
    for split in ("train", "val"):
        rows = scored[scored.split == split]
        expected = {
            "loss": brute_force.log_loss(rows.label, rows.score),
            "accuracy": (rows.label == rows.prediction).mean(),
            "precision": rows.label[rows.prediction == 1].mean(),
            "recall": rows.prediction[rows.label == 1].mean(),
            "auc": brute_force.auc(rows.label, np.ceil(199 * rows.score)),
        }
        assert history.loc[200, split].to_dict() == pytest.approx(expected, abs=1e-5)


def test_resumed_training_matches_uninterrupted_training(spark, learnable, cases):
    scored = _collect_scored_cases(spark, learnable, cases, training.resume_training)
    test = scored[scored.split == "test"]

    assert (scored.score_straight == scored.score_resumed).all()
    assert (scored.epochs_straight == scored.epochs_resumed).all()
    assert set(scored.resumed_at) == {11}
    assert (
        brute_force.auc(test.label, test.score_resumed)
        >= brute_force.auc(test.label, test.rate) - 0.02
    )
