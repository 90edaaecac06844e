"""Validate the outcome column before splitting or training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cohortspark.sources.quarantine import set_aside

INVALID_LABELS = "invalid_labels"


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a `ValueError` listing any `columns` missing from `df`."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"The table lacks the columns: {', '.join(missing_cols)}.")


def filter_valid_labels(cases: DataFrame, outcome_col: str) -> DataFrame:
    """Keep the cases whose outcome is 0 or 1, and add the outcome as an integer `label` column."""
    return cases.filter(col(outcome_col).isin(0, 1)).withColumn(
        "label", col(outcome_col).cast("int")
    )


def with_label_problems(cases: DataFrame, outcome_col: str) -> DataFrame:
    """Add a `label` for valid outcomes and a `problem` ('null_label' or 'non_binary_label') for invalid ones."""
    outcome = col(outcome_col)
    problem = when(outcome.isNull(), "null_label").when(
        ~outcome.isin(0, 1), "non_binary_label"
    )
    return cases.withColumns(
        {"label": when(outcome.isin(0, 1), outcome).cast("int"), "problem": problem}
    )


def quarantine_invalid_labels(
    cases: DataFrame, outcome_col: str, output_folder: str, strict: bool = False
) -> int:
    """Quarantine cases with invalid labels and return their count. In `strict` mode, raise if there are any."""
    require_columns(cases, [outcome_col])
    invalid_count = set_aside(
        with_label_problems(cases, outcome_col).filter("problem IS NOT NULL"),
        output_folder,
        INVALID_LABELS,
    )
    if strict and invalid_count:
        raise ValueError(
            f"{invalid_count:,} cases have no valid {outcome_col}; see the quarantine in {output_folder}."
        )
    return invalid_count


def select_for_modelling(
    cases: DataFrame,
    columns: Sequence[str],
    outcome_col: str,
    output_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid labels, then return `columns`, `label` and `problem` for every case, valid or not."""
    require_columns(cases, [*columns, outcome_col])
    quarantine_invalid_labels(
        cases.select(*columns, outcome_col), outcome_col, output_folder, strict
    )
    return with_label_problems(cases, outcome_col).select(*columns, "label", "problem")
