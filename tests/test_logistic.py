import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from cohortspark.domain import NUMERIC_COLUMNS, OUTCOME
from cohortspark.models import blocks, fitted
from cohortspark.models import training as block_training
from cohortspark.models.encoding import Features
from cohortspark.models.learner import aggregate_examples
from cohortspark.models.logistic import LogisticRegression
from cohortspark.plans.regression import cohort_coefficients, site_coefficients
from cohortspark.queries import training
from cohortspark.queries.ingest import WIDE_TABLE_SQL
from cohortspark.runtime import create_local_dataframe
from cohortspark.sources.tables import read_table
from tests import brute_force
from tests.support import run_sql


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_optimal(coefficients: pd.DataFrame, cases: pd.DataFrame):
    expected = brute_force.fit_balanced_logistic(cases)
    assert sorted(coefficients.feature) == sorted(expected.index)
    np.testing.assert_allclose(
        coefficients.coefficient, expected[coefficients.feature], atol=1e-7
    )
    np.testing.assert_allclose(
        coefficients.odds_ratio, np.exp(coefficients.coefficient)
    )


def assert_optimal_per_site(coefficients: pd.DataFrame, folder: str):
    cases = brute_force.labelled_cases(folder)
    cases_by_site = {
        site: site_cases
        for site, site_cases in cases.groupby("site_id")
        if site_cases.label.nunique() == 2
    }
    assert set(coefficients.site_id) == set(cases_by_site)
    for site, site_cases in cases_by_site.items():
        assert_optimal(coefficients[coefficients.site_id == site], site_cases)


def test_coefficients_are_optimal(spark, folder):
    assert_optimal(
        training.logreg_balanced(spark, folder).toPandas(),
        brute_force.labelled_cases(folder),
    )


def test_coefficients_are_optimal_for_each_site_with_both_classes(spark, folder):
    assert_optimal_per_site(training.logreg_per_site(spark, folder).toPandas(), folder)


def test_coefficients_are_optimal_for_sites_split_across_tasks(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(block_training, "MAX_BLOCK_SIZE", 12)
    monkeypatch.setattr(block_training, "FITS_PER_WAVE", 2)
    monkeypatch.setattr(blocks, "MAX_PARTIAL_SUMS", 2)
    assert_optimal_per_site(
        training.logreg_per_site(spark, odd_tables).toPandas(), odd_tables
    )


def test_fitting_from_shards_uses_merged_table(spark, folder):
    wide_table = run_sql(
        f"SELECT *, {OUTCOME} AS label FROM ({WIDE_TABLE_SQL}) WHERE label IS NOT NULL",
        folder,
    )
    assert_optimal(
        training.build_and_fit_logreg(spark, folder).toPandas(),
        wide_table.to_pandas(integer_object_nulls=True),
    )


def test_intake_scores_match_reference_model(spark, folder):
    intake_pdf = (
        brute_force.read_cases(folder, "intake_cases")
        .drop_duplicates("intake_id")
        .sort_values("intake_id")
    )
    scored_pdf = (
        training.fit_and_score_intake(spark, folder).toPandas().sort_values("intake_id")
    )

    assert list(zip(scored_pdf.intake_id, scored_pdf.case_id)) == list(
        zip(intake_pdf.intake_id, intake_pdf.case_id)
    )
    expected = brute_force.logistic_scores(
        brute_force.labelled_cases(folder), intake_pdf, NUMERIC_COLUMNS
    )
    np.testing.assert_allclose(scored_pdf.score, expected, rtol=1e-8)
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()


def test_intake_scoring_uses_site_model_with_cohort_fallback(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(fitted, "ROWS_PER_MODEL_COPY", 5)
    cases = brute_force.labelled_cases(odd_tables)
    intake_pdf = brute_force.read_cases(odd_tables, "intake_cases")
    result_pdf = (
        training.score_intake_per_site(spark, odd_tables)
        .drop("site_id", "case_id")
        .toPandas()
    )
    scored_pdf = intake_pdf.drop_duplicates("intake_id").merge(
        result_pdf, "left", validate="1:1"
    )

    assert set(scored_pdf.model) == {"site", "cohort"}
    for site, site_scores in scored_pdf.groupby("site_id", dropna=False):
        site_cases = cases[cases.site_id == site]
        expected_model, train_pdf = (
            ("site", site_cases)
            if site_cases.label.nunique() == 2
            else ("cohort", cases)
        )
        assert set(site_scores.model) == {expected_model}
        np.testing.assert_allclose(
            site_scores.score,
            brute_force.logistic_scores(train_pdf, site_scores),
            rtol=1e-7,
        )


def test_per_fit_scoring_scales_to_thousands_of_models(spark):
    df = spark.range(10_000).selectExpr(
        "id DIV 2 AS fit", "id % 2 AS x", "int((id + id DIV 2) % 2) AS label"
    )
    features = Features(("x",))
    scored_pdf = (
        LogisticRegression()
        .fit(aggregate_examples(df, features, col("fit")), features)
        .score(df)
        .toPandas()
    )
    # At the optimum, the log odds of the true label equal the probability of the opposite label.
    true_label_prob = np.where(
        scored_pdf.label == 1, scored_pdf.score, 1 - scored_pdf.score
    )
    assert len(scored_pdf) == 10_000
    np.testing.assert_allclose(
        np.log(true_label_prob / (1 - true_label_prob)), 1 - true_label_prob
    )


def test_converges_with_high_cardinality_feature(spark):
    df = spark.range(20_000).selectExpr(
        "0L AS fit", "id % 5000 AS wide", "id % 3 AS few", "int(id % 7 < 3) AS label"
    )
    features = Features(("few", "wide"))
    result = LogisticRegression().fit(aggregate_examples(df, features), features)
    scored_pdf = result.score(df).toPandas()
    residuals = [
        (scored_pdf.label - scored_pdf.score).groupby(scored_pdf[name]).sum()
        for name in features.categorical
    ]
    np.testing.assert_allclose(
        result.model.layers[0].weights[0], np.concatenate(residuals), atol=1e-7
    )


def test_converges_with_rare_category_among_billions_of_cases(spark):
    counts = [
        ("a", 0, 60 * 10**9),
        ("a", 1, 20 * 10**9),
        ("b", 0, 10 * 10**9),
        ("b", 1, 30 * 10**9),
        ("rare", 1, 2),
    ]
    features = Features(categorical=("x",))
    examples = aggregate_examples(
        create_local_dataframe(spark, counts, "x string, label int, n long"),
        features,
        cases=col("n"),
    )
    model = LogisticRegression().fit(examples, features).model
    (coef_a, coef_b, coef_rare), intercept = (
        model.layers[0].weights[0],
        model.layers[0].bias[0],
    )

    assert model.iterations < 30
    assert (intercept + coef_a, intercept + coef_b) == pytest.approx(
        (np.log(1 / 3), np.log(3)), abs=1e-6
    )
    assert coef_a + coef_b + coef_rare == pytest.approx(0, abs=1e-3)
    assert coef_rare == pytest.approx(2 / (1 + np.exp(intercept + coef_rare)), abs=1e-3)


@pytest.mark.parametrize("kept", [f"{OUTCOME} = 1", "false"])
def test_missing_class_raises_for_cohort_and_skips_sites(spark, odd_tables, kept):
    cohort_df = read_table(spark, odd_tables, "cohort_cases").where(kept)
    with pytest.raises(ValueError, match="both classes"):
        cohort_coefficients(cohort_df)
    assert site_coefficients(cohort_df).collect() == []


def test_all_null_markers_produce_intercept_only_model(spark, odd_tables):
    cohort_df = read_table(spark, odd_tables, "cohort_cases")
    null_markers = {
        name: lit(None).cast(dtype)
        for name, dtype in cohort_df.dtypes
        if name.endswith("_status")
    }
    ((feature, coefficient, _),) = cohort_coefficients(
        cohort_df.withColumns(null_markers)
    ).collect()
    assert (feature, coefficient) == ("intercept", pytest.approx(0, abs=1e-9))
