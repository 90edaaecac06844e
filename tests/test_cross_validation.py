import time
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import col, lit, when

from cohortspark.domain import OUTCOME
from cohortspark.models.encoding import Features
from cohortspark.models.group_rate import GroupRateLearner
from cohortspark.models.presets import DEFAULT_SPECS, MARKER_FEATURES, specs_from_table
from cohortspark.models.validation import CrossValidation, ModelSpec
from cohortspark.operators.labels import filter_valid_labels
from cohortspark.runtime import create_local_dataframe
from cohortspark.sources.tables import read_table
from tests import brute_force


@pytest.fixture(params=["small_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def cases(spark, small_tables):
    return filter_valid_labels(read_table(spark, small_tables, "cohort_cases"), OUTCOME)


@dataclass
class RecordingLearner:
    """Test spy that records the examples passed to each fit call."""

    calls: list = field(default_factory=list, compare=False)

    def fit(self, examples, features):
        self.calls.append(examples.toPandas())
        return GroupRateLearner().fit(examples, features)


def iter_folds(oof_df, folder):
    """Yield (fold number, training cases, test cases) for each fold of an out-of-fold result."""
    cases = brute_force.labelled_cases(folder)
    merged_pdf = cases.merge(oof_df.toPandas(), on=["case_id", "label"])
    assert len(merged_pdf) == 5 * len(cases)
    for _, repeat_pdf in merged_pdf.groupby("repeat_no"):
        for fold in range(5):
            yield fold, repeat_pdf[repeat_pdf.fold_no != fold], repeat_pdf[
                repeat_pdf.fold_no == fold
            ]


def exact_rates(
    train_pdf: pd.DataFrame, cases: pd.DataFrame, balanced: bool
) -> list[float]:
    class_weights = [
        Fraction(1, int((train_pdf.label == label).sum())) if balanced else 1
        for label in (0, 1)
    ]

    def compute_positive_rate(labels) -> float:
        weighted_positives = class_weights[1] * int(labels.sum())
        return float(
            weighted_positives
            / (weighted_positives + class_weights[0] * int((labels == 0).sum()))
        )

    rates = {
        pattern: compute_positive_rate(group_pdf.label)
        for pattern, group_pdf in train_pdf.groupby("pattern")
    }
    overall_rate = compute_positive_rate(train_pdf.label)
    return [rates.get(pattern, overall_rate) for pattern in cases.pattern]


def test_marker_model_scores_deduplicated_inputs_alongside_numeric_model(spark):
    scored_row_counts = {}

    @dataclass
    class ConstantLearner:
        features: Features | None = None

        def fit(self, examples, features):
            return ConstantLearner(features)

        def score(self, df):
            scored_row_counts.setdefault(self.features, []).append(df.count())
            return df.withColumn("score", lit(0.5))

    df = spark.range(400).selectExpr(
        "id", "id / 7 AS x", "id % 3 AS c", "int(id % 2) AS label"
    )
    numeric = Features(numeric=("x",))
    markers = Features(("c",))
    specs = [
        ModelSpec("numeric", ConstantLearner(), numeric),
        ModelSpec("markers", ConstantLearner(), markers),
    ]
    cv = CrossValidation(df, "id", specs, folds=2, repeats=1)

    assert (
        cv.scores().where("numeric.score = 0.5 AND markers.score = 0.5").count() == 400
    )
    assert [row.n for row in cv.fold_metrics().collect()] == [200] * 4
    assert scored_row_counts == {numeric: [400, 400], markers: [2 * 3, 2 * 3 * 2]}


def test_held_out_fold_does_not_leak_into_fit_or_threshold(cases):
    def run_first_fold(df):
        learner = RecordingLearner()
        spec = ModelSpec(
            "model",
            learner,
            MARKER_FEATURES,
            use_class_weight=True,
            tune_threshold=True,
        )
        scores_df = CrossValidation(df, "case_id", [spec], folds=2, repeats=1).scores()
        test_pdf = (
            scores_df.where("fold_no = 0")
            .select("case_id", "model.threshold")
            .toPandas()
        )
        examples = learner.calls[0].query("fit in (0, 2)")
        return (
            sorted(test_pdf.case_id),
            set(test_pdf.threshold),
            sorted(map(repr, examples.itertuples(index=False))),
        )

    baseline = run_first_fold(cases)
    altered_status = when(col("case_id").isin(baseline[0]), "altered").otherwise(
        col("kras_status")
    )
    assert run_first_fold(cases.withColumn("kras_status", altered_status)) == baseline


def test_equivalent_specs_share_fits_and_self_balancing_learners_get_unit_weights(
    cases,
):
    learner = RecordingLearner()
    base_spec = ModelSpec("plain", learner, MARKER_FEATURES)
    balanced_spec = ModelSpec(
        "balancing",
        learner,
        MARKER_FEATURES,
        use_class_weight=True,
        class_weight_in_model=True,
    )
    CrossValidation(
        cases,
        "case_id",
        [base_spec, base_spec.tuned("tuned"), balanced_spec],
        folds=2,
        repeats=1,
    )

    (examples,) = learner.calls
    assert (set(examples.fit), set(examples.weight)) == ({0, 1, 2, 3}, {1.0})


def test_default_specs_match_model_specs_table(spark, small_tables):
    assert specs_from_table(read_table(spark, small_tables, "model_specs")) == list(
        DEFAULT_SPECS
    )
