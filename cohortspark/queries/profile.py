"""Cohort profiling queries: missing values, marker distributions, interactions and mortality rates."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.domain import (
    ATTRIBUTES,
    INTERACTION_NAMES,
    INTERACTIONS,
    KEY_COLUMN,
    MARKER_CALLS,
    MARKER_TITLES,
    MARKERS,
    NUMERIC_COLUMNS,
    OUTCOME,
    SITE,
    WIDE_COLUMNS,
)
from cohortspark.functions import values
from cohortspark.functions.flags import with_flags
from cohortspark.operators import profile
from cohortspark.operators.labels import filter_valid_labels
from cohortspark.plans.profile import kras_by_braf, marker_outcome_rates, run_profile
from cohortspark.runtime import create_local_dataframe, new_work_folder
from cohortspark.sources.tables import read_table

LABELLED_CASES_SQL = (
    f"(SELECT *, {OUTCOME} AS label FROM cohort_cases WHERE {OUTCOME} IN (0, 1))"
)
_POSITIVE = {name: f"{name} = {calls[1]!r}" for name, calls in MARKER_CALLS.items()}


def _read_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cohort_cases")


def _rates_sql(name: str, conditions: dict[str, str], source: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{title}' AS {name}, count(*) FILTER (NOT ({predicate})) AS n_neg, count(*) FILTER ({predicate}) AS n_pos,
            100 * avg(label) FILTER (NOT ({predicate})) AS neg_rate_pct, 100 * avg(label) FILTER ({predicate}) AS pos_rate_pct
        FROM {source}"""
        for title, predicate in conditions.items()
    )


def _null_counts_sql(group_prefix: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT {group_prefix} '{name}' AS column_name, count(*) AS n_rows,
            count(*) FILTER ({name} IS NULL {f"OR isnan({name})" if name in NUMERIC_COLUMNS else ""}) AS n_null
        FROM cohort_cases GROUP BY {group_prefix} ()"""
        for name in (*WIDE_COLUMNS, *NUMERIC_COLUMNS)
    )


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cohort's rows and columns."""
    return profile.shape(_read_cohort(spark, folder))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 10 AS n_cols FROM cohort_cases"


def null_counts_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and missing values per column, grouped by site."""
    return profile.null_counts(
        _read_cohort(spark, folder), [*WIDE_COLUMNS, *NUMERIC_COLUMNS], [SITE]
    )


NULL_COUNTS_BY_SITE_SQL = _null_counts_sql("site_id,")


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values per column over the whole cohort."""
    return profile.null_counts(
        _read_cohort(spark, folder), [*WIDE_COLUMNS, *NUMERIC_COLUMNS]
    )


NULL_COUNTS_SQL = _null_counts_sql("")


def missingness_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the columns that have missing values by ascending null count."""
    return profile.missingness_ranking(_read_cohort(spark, folder), WIDE_COLUMNS)


MISSINGNESS_RANKING_SQL = f"""
WITH missing AS (FROM ({NULL_COUNTS_SQL}) WHERE n_null > 0 AND column_name IN {WIDE_COLUMNS})
SELECT column_name, n_null, (row_number() OVER (ORDER BY n_null, column_name))::INT AS rank_no FROM missing
UNION ALL SELECT '{profile.NO_MISSING_VALUES}', 0, 1 WHERE NOT EXISTS (FROM missing)"""


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute value counts for the outcome and each marker."""
    return profile.value_counts(_read_cohort(spark, folder), ATTRIBUTES)


VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS n,
        (row_number() OVER (ORDER BY n DESC, value NULLS LAST))::INT AS rank_no
    FROM cohort_cases GROUP BY {name}""" for name in ATTRIBUTES
)


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete cases, with no nulls in the key, the outcome or any of the five markers."""
    return _read_cohort(spark, folder).select(*WIDE_COLUMNS).dropna()


DROP_NULL_ROWS_SQL = f"FROM (SELECT {', '.join(WIDE_COLUMNS)} FROM cohort_cases) WHERE COLUMNS(*) IS NOT NULL"


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to cases whose BRAF status is mutant (M) or wild type (WT)."""
    return (
        _read_cohort(spark, folder)
        .select(*WIDE_COLUMNS)
        .filter(col("braf_status").isin(*MARKER_CALLS["braf_status"]))
    )


FILTER_IN_SQL = f"SELECT {', '.join(WIDE_COLUMNS)} FROM cohort_cases WHERE braf_status IN ('M', 'WT')"


def positive_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Return a boolean mask of positive marker calls for each case, preserving nulls."""
    masks = (
        (col(name) == positive_call).alias(name)
        for name, (_, positive_call) in MARKER_CALLS.items()
    )
    return _read_cohort(spark, folder).select(KEY_COLUMN, *masks)


POSITIVE_MASK_SQL = f"""
SELECT case_id, {", ".join(f"{predicate} AS {name}" for name, predicate in _POSITIVE.items())} FROM cohort_cases"""


def null_as_category(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the markers to strings, replacing nulls with a 'missing' category."""
    return _read_cohort(spark, folder).select(
        KEY_COLUMN, *(values.null_as_category(name).alias(name) for name in MARKERS)
    )


NULL_AS_CATEGORY_SQL = f"""
SELECT case_id, {", ".join(f"coalesce({name}::VARCHAR, 'missing') AS {name}" for name in MARKERS)} FROM cohort_cases"""


def outcome_rate_by_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Compare five-year mortality rates between positive and negative cases for each marker."""
    return marker_outcome_rates(_read_cohort(spark, folder))


OUTCOME_RATE_BY_MARKER_SQL = _rates_sql(
    "marker",
    {MARKER_TITLES[name]: _POSITIVE[name] for name in MARKERS},
    LABELLED_CASES_SQL,
)


def rate_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot mortality rates and case counts by KRAS and BRAF status."""
    return kras_by_braf(_read_cohort(spark, folder))


RATE_PIVOT_SQL = f"""
SELECT kras_status,
    nullif(count(*) FILTER (braf_status = 'M'), 0) AS braf_m_n,
    nullif(count(*) FILTER (braf_status = 'WT'), 0) AS braf_wt_n,
    100 * avg(label) FILTER (braf_status = 'M') AS braf_m_rate_pct,
    100 * avg(label) FILTER (braf_status = 'WT') AS braf_wt_rate_pct
FROM {LABELLED_CASES_SQL} WHERE kras_status IS NOT NULL AND braf_status IN ('M', 'WT') GROUP BY ALL"""


def count_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot labelled case counts by KRAS and BRAF status."""
    return rate_pivot(spark, folder).select("kras_status", "braf_m_n", "braf_wt_n")


COUNT_PIVOT_SQL = f"SELECT kras_status, braf_m_n, braf_wt_n FROM ({RATE_PIVOT_SQL})"


def outcome_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Count survivors and deaths by marker and value, treating nulls as a separate category."""
    return profile.outcome_crosstab(
        filter_valid_labels(_read_cohort(spark, folder), OUTCOME), MARKER_TITLES
    )


OUTCOME_CROSSTAB_SQL = " UNION ALL ".join(
    f"""SELECT '{title}' AS marker, coalesce({name}::VARCHAR, 'missing') AS value,
        count(*) FILTER (label = 0) AS survived, count(*) FILTER (label = 1) AS died
    FROM {LABELLED_CASES_SQL} GROUP BY value""" for name, title in MARKER_TITLES.items()
)


def marker_pair_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mortality rates for all marker pairs to screen for joint effects."""
    return profile.pairwise_outcome_rates(
        filter_valid_labels(_read_cohort(spark, folder), OUTCOME), MARKER_CALLS
    )


MARKER_PAIR_RATES_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS marker_a, '{b}' AS marker_b, {a}::VARCHAR AS value_a, {b}::VARCHAR AS value_b,
        count(*) AS n, sum(label)::BIGINT AS died, 100 * avg(label) AS rate_pct
    FROM {LABELLED_CASES_SQL} WHERE {a} IN {MARKER_CALLS[a]} AND {b} IN {MARKER_CALLS[b]} GROUP BY {a}, {b}"""
    for a, b in combinations(MARKERS, 2)
)


def marker_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count outcomes for each distinct combination of marker values."""
    return profile.count_outcomes_by_combination(
        _read_cohort(spark, folder), MARKERS, OUTCOME
    )


MARKER_PATTERNS_SQL = f"""
SELECT {", ".join(MARKERS)}, count(*) AS n_cases, count(*) FILTER ({OUTCOME} = 0) AS survived,
    count(*) FILTER ({OUTCOME} = 1) AS died, n_cases - survived - died AS unlabelled
FROM cohort_cases GROUP BY {", ".join(MARKERS)}"""


def interaction_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five marker interaction flags for each case."""
    return with_flags(_read_cohort(spark, folder), INTERACTIONS).select(
        KEY_COLUMN, *INTERACTION_NAMES
    )


FLAG_COLUMNS_SQL = """
    ((braf_status = 'M' AND kras_status = 'WT') IS TRUE)::INT AS braf_m_kras_wt,
    ((braf_status = 'M' AND msi_status = 1) IS TRUE)::INT AS braf_m_msi_pos,
    ((braf_status = 'M' AND msi_status = 0) IS TRUE)::INT AS braf_m_msi_neg,
    ((kras_status = 'M' AND nras_status = 'M') IS TRUE)::INT AS kras_m_nras_m,
    (('M' IN (kras_status, nras_status, braf_status)) IS TRUE)::INT AS any_ras_pathway_m"""

INTERACTION_FLAGS_SQL = f"SELECT case_id, {FLAG_COLUMNS_SQL} FROM cohort_cases"


def interaction_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return each case's interaction flags that require both of two marker conditions."""
    return interaction_flags(spark, folder).select(
        KEY_COLUMN, *(flag.name for flag in INTERACTIONS if flag.needs_all)
    )


INTERACTION_ALL_SQL = (
    f"SELECT * EXCLUDE (any_ras_pathway_m) FROM ({INTERACTION_FLAGS_SQL})"
)


def interaction_any(spark: SparkSession, folder: str) -> DataFrame:
    """Flag cases with any RAS pathway mutation."""
    return interaction_flags(spark, folder).select(
        KEY_COLUMN, *(flag.name for flag in INTERACTIONS if not flag.needs_all)
    )


INTERACTION_ANY_SQL = (
    f"SELECT case_id, any_ras_pathway_m FROM ({INTERACTION_FLAGS_SQL})"
)


def interaction_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mortality rates between cases with and without each interaction flag."""
    conditions = {flag.name: flag.condition() for flag in INTERACTIONS}
    return profile.outcome_rates(
        filter_valid_labels(_read_cohort(spark, folder), OUTCOME), conditions, "flag"
    )


INTERACTION_OUTCOME_RATES_SQL = _rates_sql(
    "flag",
    {name: f"{name} = 1" for name in INTERACTION_NAMES},
    f"{LABELLED_CASES_SQL} JOIN ({INTERACTION_FLAGS_SQL}) USING (case_id)",
)


def profile_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full profiling job, write its tables, and return the summary as `section`, `item` and `n`."""
    summary = run_profile(
        _read_cohort(spark, folder), new_work_folder(spark, "profile")
    )
    rows = [("shape", item, summary[item]) for item in ("n_rows", "n_cols")]
    rows += [
        (section, *entry)
        for section in ("missing_values", "target_counts")
        for entry in summary[section].items()
    ]
    return create_local_dataframe(spark, rows, "section string, item string, n bigint")


PROFILE_STUDY_SQL = f"""
SELECT 'shape' AS section, 'n_rows' AS item, count(*) AS n FROM cohort_cases
UNION ALL SELECT 'shape', 'n_cols', 12
UNION ALL SELECT 'missing_values', column_name, n_null FROM ({NULL_COUNTS_SQL}) WHERE column_name IN {WIDE_COLUMNS}
UNION ALL SELECT 'missing_values', unnest({list(INTERACTION_NAMES)}), 0
UNION ALL SELECT 'target_counts', {OUTCOME}::VARCHAR, count(*) FROM cohort_cases
    WHERE {OUTCOME} IS NOT NULL GROUP BY {OUTCOME}"""
