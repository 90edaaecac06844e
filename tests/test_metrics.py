"""Tests for metrics, curves, thresholds and summaries against hand-computed results."""

import numpy as np
import pandas as pd
import pytest

from cohortspark.functions.metrics import METRICS, predict_at_or_above
from cohortspark.operators import curves, metrics, thresholds
from cohortspark.queries import evaluation, folds
from cohortspark.runtime import create_local_dataframe
from tests import brute_force
from tests.support import run_sql

GROUP_KEYS = ["model"]
TIED_SCORES = [
    (0, 0.1),
    (0, 0.4),
    (1, 0.4),
    (0, 0.5),
    (1, 0.5),
    (0, 0.8),
    (1, 0.8),
    (1, 0.9),
]


def make_scores_df(spark, rows):
    return create_local_dataframe(
        spark, [("m", *row) for row in rows], "model string, label int, score double"
    )


@pytest.mark.parametrize(
    ("cells", "ratios", "macro_f1", "weighted_f1"),
    [
        ((40, 0, 24, 0), (0.625, 0, 0, 0), 0.384615, 0.480769),
        ((25, 15, 15, 9), (0.53125, 0.375, 0.375, 0.375), 0.5, 0.53125),
        ((0, 40, 0, 24), (0.375, 0.375, 1, 0.545455), 0.272727, 0.204545),
        ((0, 40, 1, 23), (0.359375, 0.365079, 0.958333, 0.528736), 0.264368, 0.198276),
    ],
)
def test_metrics_from_confusion_matrix(spark, cells, ratios, macro_f1, weighted_f1):
    rows = [
        ("m", index // 2, float(index % 2), count) for index, count in enumerate(cells)
    ]
    scores_df = create_local_dataframe(
        spark, rows, "model string, label int, score double, n long"
    )
    metrics_df = metrics.compute_classification_metrics(
        scores_df, GROUP_KEYS, count="n"
    )
    report = {
        row.entry: row.f1
        for row in metrics.classification_report(metrics_df, GROUP_KEYS).collect()
    }

    assert metrics_df.first()[2:10] == pytest.approx((*cells, *ratios), abs=1e-6)
    assert (report["macro avg"], report["weighted avg"]) == pytest.approx(
        (macro_f1, weighted_f1), abs=1e-6
    )


def test_tied_scores(spark):
    scores_df = make_scores_df(spark, TIED_SCORES)
    assert metrics.roc_auc(scores_df, []).first().roc_auc == 0.71875
    assert metrics.log_loss(scores_df, GROUP_KEYS).first().log_loss == pytest.approx(
        0.607089, abs=1e-6
    )
    assert metrics.confusion_matrix(scores_df, GROUP_KEYS).first()[2:] == (3, 1, 2, 2)
    assert metrics.confusion_matrix(
        scores_df, GROUP_KEYS, predict_at_or_above()
    ).first()[2:] == (2, 2, 1, 3)
    assert thresholds.tune_threshold(scores_df, GROUP_KEYS).first()[
        1:
    ] == pytest.approx((0.4, 4 / 7, 1, 8 / 11))
    assert thresholds.tune_threshold(scores_df, GROUP_KEYS, "youden").first()[
        1:
    ] == pytest.approx((0.4, 4 / 7, 1, 4 / 7))
    assert {
        row.threshold: (row.tp, row.fp)
        for row in curves.pr_curve(scores_df, GROUP_KEYS).collect()
    } == {
        0.1: (4, 4),
        0.4: (4, 3),
        0.5: (3, 2),
        0.8: (2, 1),
        0.9: (1, 0),
        None: (0, 0),
    }


def test_tuning_breaks_ties_by_lowest_threshold(spark):
    scores_df = make_scores_df(spark, [(1, 0.2), (0, 0.4), (0, 0.6), (1, 0.8)])
    assert thresholds.tune_threshold(scores_df, GROUP_KEYS).first().threshold == 0.2
    with pytest.raises(ValueError, match="Unknown criterion 'accuracy'"):
        thresholds.tune_threshold(scores_df, GROUP_KEYS, "accuracy")


def test_pair_counts_beyond_64_bits_do_not_overflow(spark):
    scores_df = make_scores_df(spark, TIED_SCORES).selectExpr(
        "*", "1000000000000 AS cases"
    )
    assert metrics.roc_auc(
        scores_df, GROUP_KEYS, "cases"
    ).first().roc_auc == pytest.approx(0.71875)
    assert (
        thresholds.tune_threshold(scores_df, GROUP_KEYS, "youden", "cases")
        .first()
        .threshold
        == 0.4
    )


@pytest.fixture(scope="module")
def hard_scores() -> pd.DataFrame:
    rng, size = np.random.default_rng(3), 30_000
    signal = rng.random(size)
    groups = {
        "spread": (rng.random(size) < signal, signal),
        "narrow band": (rng.random(size) < signal, 0.5 + signal * 1e-9),
        "rare positives": (rng.random(size) < signal**4000, signal),
        "heavy ties": (rng.random(size) < signal, np.where(signal < 0.6, 0.25, signal)),
        "constant": (signal < 0.3, np.full(size, 1.0)),
        "no positives": (signal < 0, signal),
        "single": (signal[:1] >= 0, signal[:1]),
    }
    group_pdfs = (
        pd.DataFrame({"model": name, "label": y.astype(int), "score": x})
        for name, (y, x) in groups.items()
    )
    return pd.concat(group_pdfs, ignore_index=True)


def assert_valid_thinned_curve(curve: pd.DataFrame, scores_pdf: pd.DataFrame):
    cutoffs = np.sort(curve.threshold)
    scores = np.sort(scores_pdf.score)
    assert len(set(cutoffs)) == len(cutoffs) <= 200
    assert set(cutoffs) <= set(scores) and (cutoffs[0], cutoffs[-1]) == (
        scores[0],
        scores[-1],
    )
    gap_counts = np.searchsorted(scores, cutoffs[1:], "left") - np.searchsorted(
        scores, cutoffs[:-1], "right"
    )
    assert gap_counts.max(initial=0) <= 0.01 * len(scores_pdf)
    predictions = scores_pdf.score.to_numpy() >= curve.threshold.to_numpy()[:, None]
    true_positives = predictions @ scores_pdf.label.to_numpy()
    np.testing.assert_allclose(
        curve.precision, true_positives / predictions.sum(axis=1)
    )
    np.testing.assert_allclose(
        curve.recall, true_positives / max(scores_pdf.label.sum(), 1)
    )


def assert_near_optimal_f1(result, scores_pdf: pd.DataFrame):
    cumulative = scores_pdf.groupby("score").label.agg(["sum", "count"])[::-1].cumsum()
    assert result.n == len(scores_pdf)
    assert result.f1 == pytest.approx(
        float(brute_force.f1_at(scores_pdf.label, scores_pdf.score, result.threshold))
    )
    assert (
        result.f1
        >= (
            2 * cumulative["sum"] / (cumulative["count"] + scores_pdf.label.sum())
        ).max()
        - 0.01
    )


def test_approximate_curves_meet_error_bounds_on_edge_case_scores(spark, hard_scores):
    scores_df = spark.createDataFrame(hard_scores).repartition(7)
    curves_pdf = curves.downsample_pr_curve(scores_df, GROUP_KEYS).toPandas()
    tuned_thresholds = {
        row.model: row
        for row in thresholds.tune_threshold_approx(scores_df, GROUP_KEYS).collect()
    }
    for model, scores_pdf in hard_scores.groupby("model"):
        assert_valid_thinned_curve(curves_pdf[curves_pdf.model == model], scores_pdf)
        assert_near_optimal_f1(tuned_thresholds[model], scores_pdf)


@pytest.mark.parametrize("source", ["tables", "odd_tables"])
def test_approximate_queries_meet_error_bounds(spark, request, source):
    folder = request.getfixturevalue(source)
    group_keys = ["study_id", "model"]
    grouped_scores = (
        run_sql(evaluation.valid_scores_sql("holdout_scores", "val"), folder)
        .to_pandas()
        .groupby(group_keys)
    )
    grouped_curves = (
        evaluation.pr_curve_thinned(spark, folder).toPandas().groupby(group_keys)
    )
    tuned_thresholds = (
        evaluation.tune_threshold_approx(spark, folder).toPandas().set_index(group_keys)
    )

    assert len(grouped_scores) == len(grouped_curves) == len(tuned_thresholds)
    for group, scores_pdf in grouped_scores:
        assert_valid_thinned_curve(grouped_curves.get_group(group), scores_pdf)
        assert_near_optimal_f1(tuned_thresholds.loc[group], scores_pdf)


def test_leaderboard_matches_summary_to_three_decimal_places(spark, odd_tables):
    leaderboard = (
        folds.cv_leaderboard(spark, odd_tables)
        .toPandas()
        .set_index(["study_id", "model"])
    )
    summary = run_sql(folds.CV_SUMMARY_SQL, odd_tables).to_pandas()

    assert leaderboard[list(METRICS)].notna().sum().sum() == len(summary)
    for row in summary.itertuples():
        actual = [
            float(value)
            for value in leaderboard.loc[(row.study_id, row.model), row.metric].split(
                "+/-"
            )
        ]
        assert actual == pytest.approx(
            [row.mean, row.std], abs=0.0005 + 1e-9, nan_ok=True
        )
