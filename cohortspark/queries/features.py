"""Feature preprocessing, fitted only on the cohort and then applied to new cases."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from cohortspark.domain import INTERACTION_NAMES, MARKERS, NUMERIC_COLUMNS
from cohortspark.models.presets import CLINICAL_FEATURES, INTERACTION_FEATURES
from cohortspark.models.stages import (
    MedianImputer,
    ModeImputer,
    OneHotEncoder,
    Preprocessor,
    StandardScaler,
)
from cohortspark.plans.intake import deduplicate_submissions
from cohortspark.queries.profile import FLAG_COLUMNS_SQL
from cohortspark.sources.tables import read_table

_INTAKE = "(SELECT DISTINCT ON (intake_id) * FROM intake_cases) AS intake"


def _fit_and_transform(
    spark: SparkSession, folder: str, estimator: Estimator, columns: tuple[str, ...]
) -> DataFrame:
    transformer = estimator.fit(read_table(spark, folder, "cohort_cases"))
    return transformer.transform(
        deduplicate_submissions(read_table(spark, folder, "intake_cases"), columns)
    )


def _mode_imputed_sql(column: str) -> str:
    mode_sql = f"SELECT {column} FROM cohort_cases WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({column}, ({mode_sql}))"


def _median_imputed_sql(column: str) -> str:
    median_sql = f"SELECT median({column}::DOUBLE) FROM cohort_cases WHERE isfinite({column}::DOUBLE)"
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE ELSE ({median_sql}) END"


def _scaled_sql(column: str) -> str:
    imputed_sql = _median_imputed_sql(column)
    stddev_sql = (
        f"SELECT coalesce(nullif(stddev_pop({imputed_sql}), 0), 1) FROM cohort_cases"
    )
    return f"({imputed_sql} - (SELECT avg({imputed_sql}) FROM cohort_cases)) / ({stddev_sql})"


_KNOWN_CATEGORY_COLUMNS = ", ".join(
    f"list_sort(list_distinct(list({name}))) AS known_{name}" for name in MARKERS
)
_CATEGORIES = f"(SELECT {_KNOWN_CATEGORY_COLUMNS} FROM cohort_cases)"
_INDICATORS = " || ".join(
    f"[(value IS NOT DISTINCT FROM {name})::INT FOR value IN known_{name}]"
    for name in MARKERS
)
_IMPUTED_MARKERS = ", ".join(f"{_mode_imputed_sql(name)} AS {name}" for name in MARKERS)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing markers with the cohort's mode."""
    return _fit_and_transform(spark, folder, ModeImputer(MARKERS), MARKERS)


IMPUTE_MODE_SQL = f"SELECT intake_id, {_IMPUTED_MARKERS} FROM {_INTAKE}"


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing numeric values with the cohort's exact median."""
    return _fit_and_transform(
        spark, folder, MedianImputer(NUMERIC_COLUMNS), NUMERIC_COLUMNS
    ).select("intake_id", *NUMERIC_COLUMNS)


IMPUTE_MEDIAN_SQL = f"""
SELECT intake_id, {", ".join(f"{_median_imputed_sql(name)} AS {name}" for name in NUMERIC_COLUMNS)} FROM {_INTAKE}"""


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing numeric values with an approximate median from a single scan, and flag the imputed values."""
    imputed_df = _fit_and_transform(
        spark, folder, MedianImputer(NUMERIC_COLUMNS, approximate=True), NUMERIC_COLUMNS
    )
    return imputed_df.withColumnsRenamed(
        {"age_years_filled": "age_filled", "node_count_filled": "nodes_filled"}
    )


def impute_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Impute a missing MSI status or node count with 0. No fitting is required."""
    return deduplicate_submissions(
        read_table(spark, folder, "intake_cases"), ["msi_status", "node_count"]
    ).fillna(0)


IMPUTE_CONSTANT_SQL = f"""
SELECT intake_id, coalesce(msi_status, 0) AS msi_status, coalesce(node_count, 0) AS node_count FROM {_INTAKE}"""


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the markers using the cohort's categories, and count unseen values."""
    return _fit_and_transform(spark, folder, OneHotEncoder(MARKERS), MARKERS).drop(
        *MARKERS
    )


ONE_HOT_SQL = f"""
SELECT intake_id, {_INDICATORS} AS indicators,
    {" + ".join(f"(list_contains(known_{name}, {name}) IS FALSE)::INT" for name in MARKERS)} AS n_unseen
FROM {_INTAKE}, {_CATEGORIES}"""


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Impute numeric columns with the cohort's median, then standardise with its mean and population standard deviation."""
    scaled_df = _fit_and_transform(
        spark, folder, StandardScaler(NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )
    return scaled_df.toDF("intake_id", "age_scaled", "nodes_scaled")


STANDARD_SCALE_SQL = f"""
SELECT intake_id, {_scaled_sql("age_years")} AS age_scaled, {_scaled_sql("node_count")} AS nodes_scaled
FROM {_INTAKE}"""


def preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Build feature vectors of imputed and scaled numeric columns, followed by imputed and one-hot encoded markers."""
    features_df = _fit_and_transform(
        spark, folder, Preprocessor(CLINICAL_FEATURES), (*NUMERIC_COLUMNS, *MARKERS)
    )
    return features_df.select("intake_id", "features")


PREPROCESS_SQL = f"""
SELECT intake_id, [value FOR value IN [age_scaled, nodes_scaled] IF value IS NOT NULL] || {_INDICATORS} AS features
FROM ({IMPUTE_MODE_SQL}) JOIN ({STANDARD_SCALE_SQL}) USING (intake_id), {_CATEGORIES}"""


def preprocess_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Build feature vectors of imputed and one-hot encoded markers, followed by the five interaction flags."""
    return _fit_and_transform(
        spark, folder, Preprocessor(INTERACTION_FEATURES), MARKERS
    ).select("intake_id", "features")


PREPROCESS_INTERACTIONS_SQL = f"""
SELECT intake_id, ({_INDICATORS} || [{", ".join(INTERACTION_NAMES)}])::DOUBLE[] AS features
FROM ({IMPUTE_MODE_SQL}) JOIN (SELECT intake_id, {FLAG_COLUMNS_SQL} FROM {_INTAKE}) USING (intake_id), {_CATEGORIES}"""
