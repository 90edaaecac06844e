"""Exploratory data profiling for the cohort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cohortspark.domain import (
    ATTRIBUTES,
    INTERACTION_NAMES,
    INTERACTIONS,
    KEY_COLUMN,
    MARKER_CALLS,
    MARKER_TITLES,
    OUTCOME,
    WIDE_COLUMNS,
)
from cohortspark.functions.flags import with_flags
from cohortspark.operators import profile
from cohortspark.operators.labels import filter_valid_labels
from cohortspark.runtime import collect_bounded, materialize
from cohortspark.sources.outputs import Output, write_tables

MAX_OUTCOME_CODES = 100_000


def marker_outcome_rates(
    cohort: DataFrame, count_column: str | None = None
) -> DataFrame:
    """Compute the mortality rate by marker status. Any call other than the positive call is treated as negative."""
    positive_conditions = {
        MARKER_TITLES[name]: col(name) == calls[1]
        for name, calls in MARKER_CALLS.items()
    }
    return profile.outcome_rates(
        filter_valid_labels(cohort, OUTCOME),
        positive_conditions,
        "marker",
        count_column,
    )


def kras_by_braf(cohort: DataFrame, count_column: str | None = None) -> DataFrame:
    """Compute case counts and mortality rates by KRAS status, pivoted on BRAF status."""
    pivot_aliases = {"M": "braf_m", "WT": "braf_wt"}
    return profile.rate_pivot(
        filter_valid_labels(cohort, OUTCOME),
        "kras_status",
        "braf_status",
        pivot_aliases,
        count_column,
    )


def run_profile(cohort: DataFrame, output_folder: str) -> dict:
    """Write the four profile tables and the `profile_summary` document from a single scan, and return the summary."""
    masked_key = when(col(KEY_COLUMN).isNotNull(), "").alias(KEY_COLUMN)
    counts_df = materialize(
        with_flags(
            profile.count_combinations(cohort, [masked_key, *ATTRIBUTES]), INTERACTIONS
        )
    )
    tables = {
        "outcome_rate_by_marker": marker_outcome_rates(counts_df, "cases"),
        "rate_pivot": kras_by_braf(counts_df, "cases"),
        "outcome_crosstab": profile.outcome_crosstab(
            filter_valid_labels(counts_df, OUTCOME), MARKER_TITLES, "cases"
        ),
        "missingness_ranking": profile.missingness_ranking(
            counts_df, WIDE_COLUMNS, "cases"
        ),
    }
    write_tables(cohort.sparkSession, output_folder, tables)

    columns = [*WIDE_COLUMNS, *INTERACTION_NAMES]
    null_counts = collect_bounded(
        profile.null_counts(counts_df, columns, count="cases"), len(columns), "columns"
    )
    outcome_counts = profile.count_combinations(
        counts_df.dropna(subset=[OUTCOME]), [OUTCOME], "cases"
    )
    outcome_counts = sorted(
        collect_bounded(outcome_counts, MAX_OUTCOME_CODES, "outcome codes"),
        key=lambda row: row[OUTCOME],
    )
    summary = {
        "n_rows": null_counts[0]["n_rows"],
        "n_cols": len(columns),
        "missing_values": {row["column_name"]: row["n_null"] for row in null_counts},
        "target_counts": {str(row[OUTCOME]): row["cases"] for row in outcome_counts},
    }
    Output(cohort.sparkSession, f"{output_folder}/profile_summary").write_document(
        summary
    )
    return summary
