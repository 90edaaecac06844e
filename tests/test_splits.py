from fractions import Fraction
from itertools import combinations

import pandas as pd
import pytest

from cohortspark.operators import splits
from cohortspark.queries import sampling
from tests import brute_force
from tests.support import collect_sorted_rows


def make_cases(spark, negatives: int, positives: int):
    return spark.range(negatives + positives).selectExpr(
        "concat('PT-', id) AS key", f"int(id >= {negatives}) AS label"
    )


def class_sizes(pdf: pd.DataFrame) -> list[int]:
    return [int((pdf.label == label).sum()) for label in (0, 1)]


def test_class_allocation_uses_largest_remainder_method():
    for fraction in (Fraction(1, 5), Fraction(3, 20), Fraction(3, 17), Fraction(1, 2)):
        for negatives in range(40):
            for positives in range(1, 40):
                expected = brute_force.holdout_class_sizes(
                    negatives, positives, fraction
                )
                assert (
                    list(splits.allocate_class_counts((negatives, positives), fraction))
                    == expected
                )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((130, 71), {"test": [20, 11], "val": [19, 11], "train": [91, 49]}),
        ((264, 159), {"test": [40, 24], "val": [40, 24], "train": [184, 111]}),
        ((0, 7), {"test": [0, 2], "val": [0, 1], "train": [0, 4]}),
        ((1, 1), {"test": [1, 0], "val": [0, 1]}),
        ((0, 0), {}),
    ],
)
def test_train_val_test_split_sizes(spark, sizes, expected):
    split_df = splits.train_val_test_split(make_cases(spark, *sizes), "key")
    assert {
        name: class_sizes(rows) for name, rows in split_df.toPandas().groupby("split")
    } == expected
    summary = {
        row.split: (row.n, row.pos_frac is None)
        for row in splits.split_summary(split_df).collect()
    }
    assert summary == {
        name: (sum(expected.get(name, [])), name not in expected)
        for name in splits.SPLITS
    }


def test_holdout_is_exact_and_independent_of_key_order_and_site(spark, tables):
    holdout_pdf = sampling.stratified_holdout(spark, tables).toPandas()
    cases = (
        brute_force.labelled_cases(tables)
        .merge(holdout_pdf, on=["case_id", "label"])
        .sort_values("case_id")
    )

    assert len(cases) == len(holdout_pdf)
    assert class_sizes(cases[cases.held_out]) == brute_force.holdout_class_sizes(
        *class_sizes(cases), Fraction(1, 5)
    )
    for subset in (
        cases[:2000],
        cases[-2000:],
        cases[cases.site_id == cases.site_id.mode()[0]],
    ):
        assert subset.held_out.mean() == pytest.approx(0.2, abs=0.04)


def test_fold_assignment_depends_on_seed_not_row_order_or_partitioning(spark):
    def assign_folds(df, seed=42):
        return collect_sorted_rows(
            splits.repeated_stratified_kfold(
                df, "key", 3, 2, seed, tuning=Fraction(1, 5)
            )
        )

    cases_df = make_cases(spark, 300, 111)
    assert assign_folds(cases_df) == assign_folds(
        cases_df.orderBy("key", ascending=False).repartition(5)
    )
    assert assign_folds(cases_df) != assign_folds(cases_df, seed=43)


@pytest.mark.parametrize("sizes", [(264, 159), (13, 8), (3, 3), (2, 0), (1004, 4)])
def test_fold_sizes_differ_by_at_most_one(spark, sizes):
    folds = splits.repeated_stratified_kfold(
        make_cases(spark, *sizes), "key"
    ).toPandas()
    assert (
        len(folds.drop_duplicates(["key", "repeat_no"])) == len(folds) == 5 * sum(sizes)
    )
    for _, repeat_pdf in folds.groupby("repeat_no"):
        for rows in (
            repeat_pdf,
            repeat_pdf[repeat_pdf.label == 0],
            repeat_pdf[repeat_pdf.label == 1],
        ):
            counts = [(rows.fold_no == fold).sum() for fold in range(5)]
            assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1


def test_repeats_are_independent(spark, tables):
    folds = sampling.repeated_stratified_kfold(spark, tables).toPandas()
    folds_by_repeat = folds.pivot(
        index="case_id", columns="repeat_no", values="fold_no"
    )
    for first, second in combinations(range(5), 2):
        assert (
            folds_by_repeat[first] == folds_by_repeat[second]
        ).mean() == pytest.approx(0.2, abs=0.02)


def test_each_fold_has_independent_stratified_validation_split(spark, tables):
    nested_df = sampling.nested_tuning_split(spark, tables)
    assert collect_sorted_rows(nested_df.drop("roles")) == collect_sorted_rows(
        sampling.repeated_stratified_kfold(spark, tables)
    )
    for _, repeat_pdf in nested_df.toPandas().groupby("repeat_no"):
        roles = [repeat_pdf.roles.str[fold] for fold in range(5)]
        for fold, role in enumerate(roles):
            assert ((role == "T") == (repeat_pdf.fold_no == fold)).all()
            expected = brute_force.holdout_class_sizes(
                *class_sizes(repeat_pdf[role != "T"]), Fraction(1, 5)
            )
            assert class_sizes(repeat_pdf[role == "V"]) == expected
        for first, second in combinations(roles, 2):
            assert (
                second[(first == "V") & (second != "T")] == "V"
            ).mean() == pytest.approx(0.2, abs=0.05)


def test_split_queries_return_exact_sizes_on_edge_case_data(spark, odd_tables):
    cases = brute_force.labelled_cases(odd_tables)
    holdout_pdf = sampling.stratified_holdout(spark, odd_tables).toPandas()
    split_pdf = sampling.train_val_test_split(spark, odd_tables).toPandas()
    train_val_pdf = split_pdf[split_pdf.split != "test"]

    assert (
        sorted(holdout_pdf.case_id)
        == sorted(split_pdf.case_id)
        == sorted(cases.case_id)
    )
    for sample, population, fraction in [
        (holdout_pdf[holdout_pdf.held_out], cases, Fraction(1, 5)),
        (split_pdf[split_pdf.split == "test"], cases, Fraction(3, 20)),
        (train_val_pdf[train_val_pdf.split == "val"], train_val_pdf, Fraction(3, 17)),
    ]:
        assert class_sizes(sample) == brute_force.holdout_class_sizes(
            *class_sizes(population), fraction
        )


def test_holdout_resamples_to_exact_sizes_when_cutoff_is_out_of_bounds(
    spark, monkeypatch
):
    monkeypatch.setattr(splits, "_BAND_WIDTH", 0.3)
    monkeypatch.setattr(splits, "_ATTEMPTS", 30)
    holdout_pdf = (
        splits.stratified_holdout(make_cases(spark, 600, 400), "key")
        .where("held_out")
        .toPandas()
    )
    assert class_sizes(holdout_pdf) == [120, 80]


def test_rejects_invalid_input(spark):
    cases_df = make_cases(spark, 10, 10)
    with pytest.raises(ValueError, match="must be unique"):
        splits.stratified_holdout(cases_df.selectExpr("'same' AS key", "label"), "key")
    with pytest.raises(ValueError, match="other than 0 or 1"):
        splits.stratified_holdout(
            cases_df.selectExpr("key", "nullif(label, 1) AS label"), "key"
        )
    with pytest.raises(ValueError, match="two folds"):
        splits.repeated_stratified_kfold(cases_df, "key", folds=1)
