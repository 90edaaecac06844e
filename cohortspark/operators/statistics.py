"""Column statistics for fitting preprocessing on training data, globally or per group.

Every function returns one row per group and `column_name`, omitting columns whose values are all missing.
`count` names an optional frequency weight column for pre-aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    expr,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from cohortspark.functions.values import finite_or_null, is_missing, row_count
from cohortspark.operators.lookup import join_null_safe
from cohortspark.operators.ranking import RangeBoundaries, compute_weighted_medians

_MODE_SQL = "min(struct(-cases, number, text)).text AS mode"


def category_statistics(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    count: str | None = None,
    max_categories: int | None = None,
) -> DataFrame:
    """Return the sorted `categories` and the `mode` of each column as strings. Numeric columns sort numerically.

    Set `max_categories` to fail on high-cardinality columns such as identifiers.
    """
    stats_df = (
        _category_counts(rows, columns, by, count)
        .groupBy(*by, "column_name")
        .agg(
            expr("sort_array(collect_list(struct(number, text))).text AS categories"),
            expr(_MODE_SQL),
        )
    )
    if max_categories is None:
        return stats_df
    error_message = concat(
        col("column_name"), lit(f" has more than {max_categories:,} categories.")
    )
    return stats_df.filter(
        assert_true(size("categories") <= max_categories, error_message).isNull()
    )


def column_modes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `mode` of each column as a string, breaking ties by the smallest value."""
    return (
        _category_counts(rows, columns, (), None)
        .groupBy("column_name")
        .agg(expr(_MODE_SQL))
    )


def exact_medians(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Return the interpolated `median` and the case count (`observed`) of each column's finite values."""
    return compute_weighted_medians(
        _numbers(rows, columns, by, count).filter("value IS NOT NULL"),
        [*by, "column_name"],
    )


def quantile_edges(
    rows: DataFrame,
    columns: Sequence[str],
    bins: int,
    by: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Return the exact upper `edges` of up to `bins` equal-frequency bins of each column's `observed` finite values."""
    group_keys = [*by, "column_name"]
    values_df = _numbers(rows, columns, by, count).filter("value IS NOT NULL")
    value_counts_df = values_df.groupBy(*group_keys, "value").agg(
        F.sum("cases").alias("cases")
    )
    return (
        RangeBoundaries.sample(values_df, group_keys, "value")
        .running_totals(value_counts_df, ["cases"], unreduced=values_df)
        .filter(
            f"{bins} * cases_running DIV cases_total > {bins} * (cases_running - cases) DIV cases_total"
        )
        .groupBy(*group_keys)
        .agg(
            expr("sort_array(collect_list(value)) AS edges"),
            expr("max(cases_total) AS observed"),
        )
    )


def approximate_medians(
    rows: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate the `median` of each column's finite values in one scan, with relative rank error <= 1 / `accuracy`."""
    values_df = _numbers(rows, columns, (), None).filter("value IS NOT NULL")
    return values_df.groupBy("column_name").agg(
        percentile_approx("value", 0.5, accuracy).alias("median")
    )


def numeric_statistics(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Return the `median` of each column, and its `mean` and population `sd` after median imputation."""
    group_keys = [*by, "column_name"]
    # Spark's variance is numerically stable but unweighted, so aggregate rows of equal weight together.
    partial_stats_df = (
        _numbers(rows, columns, by, count)
        .groupBy(*group_keys, "cases")
        .agg(
            expr("cases * count(*) AS size"),
            expr("cases * count(value) AS known"),
            expr("IF(min(value) = max(value), min(value), avg(value)) AS centre"),
            expr("var_pop(value) AS variance"),
        )
    )
    # Imputed values contribute nothing to the moments about the median, and a constant column gives exactly 0.
    return (
        join_null_safe(
            partial_stats_df,
            exact_medians(rows, columns, by, count),
            group_keys,
            "inner",
        )
        .groupBy(*group_keys, "median")
        .agg(
            expr("sum(known * (centre - median)) / sum(size) AS shift"),
            expr(
                "sum(known * (variance + pow(centre - median, 2))) / sum(size) AS square"
            ),
        )
        .select(
            *group_keys,
            "median",
            expr("median + shift AS mean"),
            expr("sqrt(square - shift * shift) AS sd"),
        )
    )


def _category_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str], count: str | None
) -> DataFrame:
    structs = []
    for field in rows.select(*columns).schema:
        value = when(~is_missing(field), col(field.name))
        sort_key = (
            value.cast("double")
            if isinstance(field.dataType, NumericType)
            else lit(0.0)
        )
        structs.append(
            struct(
                lit(field.name).alias("column_name"),
                sort_key.alias("number"),
                value.cast("string").alias("text"),
            )
        )
    return (
        rows.select(*by, row_count(count).alias("cases"), inline(array(*structs)))
        .filter("text IS NOT NULL")
        .groupBy(*by, "column_name", "number", "text")
        .agg(F.sum("cases").alias("cases"))
    )


def _numbers(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str], count: str | None
) -> DataFrame:
    structs = (
        struct(lit(name).alias("column_name"), finite_or_null(name).alias("value"))
        for name in columns
    )
    return rows.select(*by, row_count(count).alias("cases"), inline(array(*structs)))
