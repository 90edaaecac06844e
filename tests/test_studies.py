"""End-to-end tests for study results, output tables, result documents and reruns."""

import numpy as np
import pytest

from cohortspark.functions.metrics import METRICS
from cohortspark.models.presets import COMPARISON_ORDER, DEFAULT_SPECS, TUNED_VARIANTS
from cohortspark.plans.dropout import run_dropout_study
from cohortspark.plans.experiment import run_experiment
from cohortspark.queries import profile, sampling
from cohortspark.sources.outputs import Output
from tests import brute_force
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def cases(spark, learnable):
    split_pdf = sampling.train_val_test_split(spark, learnable).toPandas()
    cases = brute_force.labelled_cases(learnable).merge(
        split_pdf, on=["case_id", "label"]
    )
    return cases.assign(
        rate=brute_force.rate_scores(cases[cases.split == "train"], cases)
    )


@pytest.fixture(scope="module")
def experiment(spark, learnable, tmp_path_factory):
    """Run the experiment once and return its summary metrics and a function that gets an output by name."""
    output_dir = tmp_path_factory.mktemp("experiment")
    summary = dict(run_experiment(spark, learnable, str(output_dir)).collect())
    return summary, lambda name: Output(spark, f"{output_dir}/{name}")


def test_experiment_returns_expected_summary_metrics(learnable, experiment):
    summary, _ = experiment
    expected = {
        "cv_summary/_meta/n_splits": 5,
        "cv_summary/_meta/n_repeats": 5,
        "cv_summary/_meta/n_folds_total": 25,
    }
    for row in run_sql(sampling.SPLIT_SUMMARY_SQL, learnable).to_pylist():
        expected |= {
            f"split_sizes/{row['split']}": row["n"],
            f"split_sizes/{row['split']}_pos_frac": row["pos_frac"],
        }
    for row in run_sql(profile.PROFILE_STUDY_SQL, learnable).to_pylist():
        expected[
            f"eda_summary/{row['section']}/{row['item']}".replace("shape/", "")
        ] = row["n"]
    for row in run_sql(sampling.CLASS_WEIGHTS_SQL, learnable).to_pylist():
        expected[f"imp2_cw/class_weights/{row['label']}"] = row["weight"]
    model_metric_paths = {
        f"{model}/n_iter" for model in COMPARISON_ORDER if model not in TUNED_VARIANTS
    }
    model_metric_paths |= {
        f"{model}/{item}"
        for model in TUNED_VARIANTS
        for item in ("best_threshold", "best_f1_on_val")
    }
    for metric in METRICS:
        model_metric_paths |= {
            f"baseline/val/{metric}",
            *(f"{model}/test/{metric}" for model in COMPARISON_ORDER),
        }
        for spec in DEFAULT_SPECS:
            path = f"cv_summary/{spec.name}/{metric}"
            mean = summary[f"{path}/mean"]
            ci_half_width = 1.96 * summary[f"{path}/std"] / 5
            expected |= {
                f"{path}/n": 25,
                f"{path}/ci_low": mean - ci_half_width,
                f"{path}/ci_high": mean + ci_half_width,
            }
            model_metric_paths |= {f"{path}/mean", f"{path}/std"}

    assert summary.keys() == expected.keys() | model_metric_paths
    assert {path: summary[path] for path in expected} == pytest.approx(expected)


def test_results_document_contains_confusion_matrices_reports_and_base_models(
    learnable, cases, experiment
):
    document = experiment[1]("results").read_document()
    invalid_count = len(brute_force.read_cases(learnable)) - len(cases)

    assert document["set_aside"] == {"invalid_labels": invalid_count}
    assert (
        experiment[1]("quarantine/invalid_labels").read_parquet().count()
        == invalid_count
    )
    assert {
        model: document[model]["applied_to"] for model in TUNED_VARIANTS
    } == TUNED_VARIANTS
    for model in COMPARISON_ORDER:
        metrics = document[model]["test"]
        assert list(map(sum, metrics["confusion_matrix"])) == list(
            np.bincount(cases.label[cases.split == "test"])
        )
        assert metrics["report"].keys() == {
            "0",
            "1",
            "accuracy",
            "macro avg",
            "weighted avg",
        }
        assert metrics["report"]["1"]["f1-score"] == metrics["f1"]


@pytest.mark.parametrize(
    "name",
    ["outcome_rate_by_marker", "rate_pivot", "outcome_crosstab", "missingness_ranking"],
)
def test_profile_tables_match_reference_sql(learnable, experiment, name):
    assert_same_rows(
        experiment[1](name).read_parquet(),
        run_sql(getattr(profile, f"{name.upper()}_SQL"), learnable),
    )


def test_holdout_tables_match_summary_metrics(experiment):
    summary, get_output = experiment
    comparison, loss_curve, pr_curve, operating_points = (
        get_output(name).read_parquet().toPandas()
        for name in ("model_comparison", "loss_curve", "pr_curve", "operating_points")
    )
    for model in COMPARISON_ORDER:
        assert list(comparison[model]) == [
            summary[f"{model}/test/{metric}"] for metric in comparison.metric
        ]
    assert len(loss_curve) == summary["baseline/n_iter"]
    assert (
        len(
            operating_points.merge(
                pr_curve, on=["model", "threshold", "precision", "recall"]
            )
        )
        == 2
    )
    assert (
        operating_points.set_index("point").threshold["tuned"]
        == summary["imp3_thr_tuned_l2/best_threshold"]
    )
    best_f1 = (
        2
        * pr_curve.precision
        * pr_curve.recall
        / (pr_curve.precision + pr_curve.recall)
    ).max()
    assert best_f1 == pytest.approx(summary["imp3_thr_tuned_l2/best_f1_on_val"])


def test_cross_validation_of_all_configurations(spark, learnable, cases, experiment):
    fold_metrics = experiment[1]("cv_folds").read_parquet().toPandas()
    assignments = cases.merge(
        sampling.repeated_stratified_kfold(spark, learnable).toPandas(),
        on=["case_id", "label"],
    )
    rate_aucs, logistic_aucs = [], []
    for (repeat_no, fold_no), test in assignments.groupby(["repeat_no", "fold_no"]):
        train = assignments[
            (assignments.repeat_no == repeat_no) & (assignments.fold_no != fold_no)
        ]
        rate_aucs.append(
            brute_force.auc(test.label, brute_force.rate_scores(train, test))
        )
        logistic_aucs.append(
            brute_force.auc(
                test.label, brute_force.logistic_scores(train, test).round(12)
            )
        )
        rows = fold_metrics[
            (fold_metrics.repeat_no == repeat_no) & (fold_metrics.fold_no == fold_no)
        ]
        assert (
            list(zip(rows.n, rows.tp + rows.fn)) == [(len(test), test.label.sum())] * 9
        )

    brute_force.assert_metrics_match_counts(fold_metrics)
    aucs = fold_metrics.pivot(
        index=["repeat_no", "fold_no"], columns="model", values="roc_auc"
    )
    np.testing.assert_allclose(aucs.pop("logreg_cw"), logistic_aucs, atol=1e-6)
    assert aucs.mean().min() >= np.mean(rate_aucs) - 0.04
    for tuned_model, base_model in (
        TUNED_VARIANTS | {"interact_thr": "interact_cw"}
    ).items():
        assert (aucs[tuned_model] == aucs[base_model]).all()
    for name, rows in {
        "cv_summary": 45,
        "cv_intervals": 27,
        "cv_leaderboard": 9,
    }.items():
        assert experiment[1](name).read_parquet().count() == rows


def test_dropout_study_metrics_and_outputs(spark, learnable, cases, tmp_path):
    metrics = (
        run_dropout_study(spark, learnable, str(tmp_path)).toPandas().set_index("model")
    )
    document = Output(spark, f"{tmp_path}/dropout_results").read_document()
    train = cases[cases.split == "train"]
    test = cases[cases.split == "test"]
    class_weights = (len(train) / (2 * np.bincount(train.label))).tolist()

    brute_force.assert_metrics_match_counts(metrics)
    assert set(zip(metrics.n, metrics.positives)) == {(len(test), test.label.sum())}
    assert metrics.roc_auc.min() >= brute_force.auc(test.label, test.rate) - 0.02
    assert metrics.epochs["baseline"] == 200 and metrics.epochs.between(21, 400).all()
    assert {
        model: [row.weight_0, row.weight_1] for model, row in metrics.iterrows()
    } == {
        "baseline": [1, 1],
        "imp1_l2_dropout": [1, 1],
        "imp2_classweighted": class_weights,
    }
    assert list(document["class_weights"].values()) == class_weights
    assert [document[f"{model}_test"]["f1"] for model in metrics.index] == list(
        metrics.f1
    )
    assert Output(spark, f"{tmp_path}/training_history").read_parquet().count() == 400
