"""Tests for data profiling against hand-computed statistics for a 423-case cohort."""

import pytest

from cohortspark.domain import (
    INTERACTION_NAMES,
    INTERACTIONS,
    WIDE_COLUMNS,
    WIDE_SCHEMA,
)
from cohortspark.functions.flags import with_flags
from cohortspark.models.presets import INTERACTION_FEATURES, MARKER_FEATURES
from cohortspark.models.stages import Preprocessor
from cohortspark.operators.profile import NO_MISSING_VALUES, missingness_ranking
from cohortspark.plans.holdout import split_cohort, train_class_weights
from cohortspark.plans.profile import kras_by_braf, marker_outcome_rates, run_profile
from cohortspark.runtime import create_local_dataframe
from tests.support import collect_sorted_rows

# MSI, KRAS, RAS, NRAS and BRAF status, followed by survivor count and death count.
PATTERNS = [
    (0, "WT", "WT", "WT", "WT", 130, 62),
    (0, "M", "M", "WT", "WT", 79, 54),
    (0, "WT", "WT", "WT", "M", 14, 12),
    (0, "WT", "M", "M", "WT", 7, 3),
    (0, "WT", "M", "WT", "WT", 1, 2),
    (0, "WT", "WT", "M", "WT", 2, 1),
    (0, "WT", "WT", None, "WT", 2, 1),
    (0, "M", "M", None, "WT", 3, 1),
    (0, "M", "M", "M", "WT", 2, 0),
    (0, "M", "M", "WT", "M", 0, 1),
    (0, "M", "WT", "WT", "WT", 1, 0),
    (0, None, "WT", "WT", "WT", 2, 4),
    (0, None, "WT", None, "WT", 3, 0),
    (0, None, "WT", None, "M", 0, 2),
    (0, None, "WT", "WT", "FAIL", 1, 0),
    (0, None, "M", "M", "WT", 0, 1),
    (1, "WT", "WT", "WT", "M", 7, 11),
    (1, "WT", "WT", "WT", "WT", 7, 2),
    (1, "M", "M", "WT", "WT", 2, 2),
    (1, None, "WT", "WT", "WT", 1, 0),
]


@pytest.fixture(scope="module")
def cohort(spark):
    cases = [
        (died, *row[:5])
        for row in PATTERNS
        for died in (0, 1)
        for _ in range(row[5 + died])
    ]
    return create_local_dataframe(
        spark, [(f"PT-{i}", *case) for i, case in enumerate(cases)], WIDE_SCHEMA
    )


def test_summary(cohort, tmp_path):
    zero_null_counts = dict.fromkeys([*WIDE_COLUMNS, *INTERACTION_NAMES], 0)
    assert run_profile(cohort, str(tmp_path)) == {
        "n_rows": 423,
        "n_cols": 12,
        "missing_values": zero_null_counts | {"kras_status": 14, "nras_status": 12},
        "target_counts": {"0": 264, "1": 159},
    }


def test_failed_assay_counts_as_negative_but_is_excluded_from_pivot(cohort):
    rates = {
        row.marker: tuple(row[1:]) for row in marker_outcome_rates(cohort).collect()
    }
    assert rates["BRAF"] == pytest.approx((376, 47, 100 * 133 / 376, 100 * 26 / 47))
    assert rates["KRAS"] == pytest.approx((264, 145, 100 * 94 / 264, 100 * 58 / 145))
    assert collect_sorted_rows(kras_by_braf(cohort)) == [
        ("M", 1, 144, 100, 100 * 57 / 144),
        ("WT", 44, 220, 100 * 23 / 44, 100 * 71 / 220),
    ]


def test_interaction_flags_are_computed_before_imputation(cohort):
    expected = [44, 18, 29, 2, 205]
    vectors = (
        Preprocessor(INTERACTION_FEATURES)
        .fit(cohort)
        .transform(cohort)
        .toPandas()
        .features
    )
    assert (
        list(with_flags(cohort, INTERACTIONS).groupBy().sum(*INTERACTION_NAMES).first())
        == expected
    )
    assert [sum(column) for column in zip(*vectors)][11:] == expected


def test_encoding_and_class_weights(cohort):
    assert len(Preprocessor(MARKER_FEATURES).fit(cohort).encoder.names) == 11
    assert train_class_weights(split_cohort(cohort)) == [295 / 368, 295 / 222]


def test_handles_null_free_and_empty_cohorts(cohort, tmp_path):
    assert collect_sorted_rows(missingness_ranking(cohort.dropna(), WIDE_COLUMNS)) == [
        (NO_MISSING_VALUES, 0, 1)
    ]
    assert [
        tuple(row[1:]) for row in marker_outcome_rates(cohort.limit(0)).collect()
    ] == [(0, 0, None, None)] * 5
    assert run_profile(cohort.limit(0), str(tmp_path))["n_rows"] == 0
