"""Queries for label validation, dataset splits, cross-validation folds and class weights."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.domain import KEY_COLUMN, MARKERS, OUTCOME, SITE
from cohortspark.operators import splits, weights
from cohortspark.operators.labels import filter_valid_labels, select_for_modelling
from cohortspark.plans.inputs import run_with_label_validation
from cohortspark.runtime import new_work_folder
from cohortspark.sources.tables import read_table, table_path


def _read_labelled_cases(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_labels(read_table(spark, folder, "cohort_cases"), OUTCOME)


def feature_label_select(spark: SparkSession, folder: str) -> DataFrame:
    """Select the markers and validate the label, quarantining cases that fail validation."""
    # Use the Parquet files' schema, since an explicit schema would fill a missing column with nulls.
    cohort_df = spark.read.parquet(table_path(folder, "cohort_cases"))
    return select_for_modelling(
        cohort_df, [KEY_COLUMN, *MARKERS], OUTCOME, new_work_folder(spark, "labels")
    )


FEATURE_LABEL_SELECT_SQL = f"""
SELECT case_id, {", ".join(MARKERS)}, CASE WHEN {OUTCOME} IN (0, 1) THEN {OUTCOME} END AS label,
    CASE WHEN {OUTCOME} IS NULL THEN 'null_label' WHEN label IS NULL THEN 'non_binary_label' END AS problem
FROM cohort_cases"""


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out exactly 20% of the cases, stratified by label."""
    return splits.stratified_holdout(
        _read_labelled_cases(spark, folder).select(KEY_COLUMN, "label"), KEY_COLUMN
    )


def train_val_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the cohort 70/15/15 with exact stratified sizes, quarantining cases without a valid label."""

    def split_cohort(df: DataFrame) -> DataFrame:
        return splits.train_val_test_split(
            filter_valid_labels(df, OUTCOME).select(KEY_COLUMN, "label"), KEY_COLUMN
        )

    return run_with_label_validation(
        spark, folder, new_work_folder(spark, "split"), split_cohort
    )


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Split the cohort and report each split's size and mortality rate."""
    return splits.split_summary(
        splits.train_val_test_split(_read_labelled_cases(spark, folder), KEY_COLUMN)
    )


SPLIT_SUMMARY_SQL = f"""
WITH sizes AS (
    SELECT count(*) AS cases, count(*) FILTER ({OUTCOME} = 0) AS alive FROM cohort_cases WHERE {OUTCOME} IN (0, 1)),
drawn AS (
    SELECT *, (3 * cases + 19) // 20 AS test, (2 * test * alive + cases) // greatest(2 * cases, 1) AS test_alive,
        cases - test AS rest, (3 * rest + 16) // 17 AS val,
        (2 * val * (alive - test_alive) + rest) // greatest(2 * rest, 1) AS val_alive
    FROM sizes)
SELECT split, n, n - survivors AS positives, positives / nullif(n, 0) AS pos_frac
FROM drawn, LATERAL (VALUES ('test', test, test_alive), ('val', val, val_alive),
                            ('train', rest - val, alive - test_alive - val_alive)) AS parts(split, n, survivors)"""


def repeated_stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Assign cases to folds for stratified 5-fold cross-validation with five repeats."""
    folds_df = splits.repeated_stratified_kfold(
        _read_labelled_cases(spark, folder), KEY_COLUMN
    )
    return folds_df.select(KEY_COLUMN, "repeat_no", "label", "fold_no")


def nested_tuning_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out a stratified 20% of each fold's training cases for threshold tuning."""
    folds_df = splits.repeated_stratified_kfold(
        _read_labelled_cases(spark, folder), KEY_COLUMN, tuning=splits.TUNING_SHARE
    )
    return folds_df.select(KEY_COLUMN, "repeat_no", "label", "fold_no", "roles")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute balanced class weights from the train split."""
    return weights.class_weights(
        splits.train_val_test_split(
            _read_labelled_cases(spark, folder), KEY_COLUMN
        ).filter("split = 'train'")
    )


CLASS_WEIGHTS_SQL = f"""
SELECT label, n_class, n / (2 * n_class) AS weight
FROM ({SPLIT_SUMMARY_SQL}), LATERAL (VALUES (0, n - positives), (1, positives)) AS classes(label, n_class)
WHERE split = 'train' AND n_class > 0"""


def sample_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Add balanced class weights to each case, computed cohort-wide and per site."""
    weighted_df = weights.with_class_weight(
        _read_labelled_cases(spark, folder).select(KEY_COLUMN, SITE, "label")
    )
    return weights.with_class_weight(weighted_df, [SITE], name="site_weight")


SAMPLE_WEIGHTS_SQL = f"""
SELECT case_id, site_id, {OUTCOME} AS label,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS weight,
    count(*) OVER (PARTITION BY site_id) / (2 * count(*) OVER (PARTITION BY site_id, label)) AS site_weight
FROM cohort_cases WHERE {OUTCOME} IN (0, 1)"""
