"""Tests for physical plan properties that affect cluster performance but are not visible in query results."""

import re

import pytest

from cohortspark.queries import evaluation, features, folds, ingest, profile, sampling


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (sampling.train_val_test_split, 0),
        (sampling.nested_tuning_split, 0),
        (sampling.sample_weights, 0),
        (ingest.csv_scan, 0),
        (evaluation.apply_threshold, 0),
        (ingest.union_all, 1),
        (features.preprocess, 1),
        (profile.outcome_rate_by_marker, 1),
        (evaluation.classification_report, 1),
        (evaluation.log_loss, 1),
    ],
)
def test_number_of_shuffles(spark, small_tables, query, expected):
    plan = get_physical_plan(query(spark, small_tables))
    assert count_shuffles(plan) == expected
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [ingest.sort_by_key, ingest.manifest_scan, evaluation.pr_curve, folds.cv_summary],
)
def test_windows_over_large_groups_are_partitioned_by_range(
    spark, small_tables, tiny_ranges, query
):
    plan = get_physical_plan(query(spark, small_tables))
    windows = [line for line in plan.splitlines() if "Window [" in line]

    assert windows and all(
        re.search(r"windowspecdefinition\([^)]*(_range|_group)#\d+L,", line)
        for line in windows
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|SortMergeJoin", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables, capsys):
    evaluation.tune_threshold_f1(spark, small_tables).explain("formatted")
    ingest.dedup_keep_first(spark, small_tables).explain("formatted")
    scans = "".join(
        re.findall(r"(?:PushedFilters|ReadSchema): .*", capsys.readouterr().out)
    )

    assert "EqualTo(split,val)" in scans and "LessThanOrEqual(score,1.0)" in scans
    assert "remark" not in scans and "scored_at" not in scans
