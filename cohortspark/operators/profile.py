"""Data profiling: missing values, value counts, and outcome rates by marker.

Each table takes one scan with a map-side aggregation. With `count`, the input may be the output of
`count_combinations`, so a full profile needs only one scan. Outcome rates expect a `label` column of 0 or 1.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from cohortspark.functions.values import is_missing, null_as_category, row_count
from cohortspark.operators.ranking import with_row_numbers
from cohortspark.runtime import materialize

NO_MISSING_VALUES = "(no missing values)"


def count_combinations(
    df: DataFrame, columns: Sequence[str | Column], count: str | None = None
) -> DataFrame:
    """Count the `cases` for each distinct combination of `columns`."""
    return df.groupBy(*columns).agg(F.sum(row_count(count)).alias("cases"))


def count_outcomes_by_combination(
    df: DataFrame, columns: Sequence[str], outcome_col: str
) -> DataFrame:
    """Count the cases that survived, died or have no valid outcome for each distinct combination of `columns`."""
    counts = df.groupBy(*columns).agg(
        F.count("*").alias("n_cases"),
        count_if(col(outcome_col) == 0).alias("survived"),
        count_if(col(outcome_col) == 1).alias("died"),
    )
    return counts.withColumn("unlabelled", F.expr("n_cases - survived - died"))


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the DataFrame's `n_rows` and `n_cols`."""
    return df.agg(F.count("*").alias("n_rows"), lit(len(df.columns)).alias("n_cols"))


def null_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Count total rows (`n_rows`) and null or NaN values (`n_null`) per group and `column_name`."""
    null_count_exprs = [
        struct(
            lit(field.name).alias("column_name"),
            _count_cases_where(is_missing(field), count).alias("n_null"),
        )
        for field in df.select(*columns).schema
    ]
    totals = df.groupBy(*by).agg(
        _count_cases_where(lit(True), count).alias("n_rows"),
        array(*null_count_exprs).alias("nulls"),
    )
    return totals.select(*by, "n_rows", inline("nulls")).select(
        *by, "column_name", "n_rows", "n_null"
    )


def missingness_ranking(
    df: DataFrame, columns: Sequence[str], count: str | None = None
) -> DataFrame:
    """Rank the columns with nulls by ascending null count, or return one placeholder row if there are none."""
    ranked_df = (
        null_counts(df, columns, count=count)
        .filter("n_null > 0")
        .agg(F.expr("sort_array(collect_list(struct(n_null, column_name))) AS ranked"))
    )
    placeholder = array(
        struct(F.expr("0L AS n_null"), lit(NO_MISSING_VALUES).alias("column_name"))
    )
    exploded_df = ranked_df.select(
        posexplode(when(size("ranked") > 0, col("ranked")).otherwise(placeholder))
    )
    return exploded_df.selectExpr("col.column_name", "col.n_null", "pos + 1 AS rank_no")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and value, including null, ranked by descending count and then by value, nulls last."""
    unpivoted_df = _unpivot(
        df, {name: col(name).cast("string") for name in columns}, "column_name"
    )
    counts = materialize(
        unpivoted_df.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    )
    sort_key = F.expr(
        "struct(-n AS rarity, value IS NULL AS is_null, coalesce(value, '') AS text)"
    )
    ranked_df = with_row_numbers(counts, ["column_name"], sort_key, "rank_no", start=1)
    return ranked_df.withColumn("rank_no", col("rank_no").cast("int"))


def outcome_rates(
    df: DataFrame,
    conditions: Mapping[str, Column],
    name_col: str,
    count: str | None = None,
) -> DataFrame:
    """Return one row per named condition with the case count and outcome rate where it is false and where it is true.

    If a condition evaluates to null for a case, the case is excluded for that condition only.
    """
    died = col("label") == 1
    count_structs = [
        struct(
            lit(name).alias(name_col),
            _count_cases_where(~condition, count).alias("n_neg"),
            _count_cases_where(condition, count).alias("n_pos"),
            _count_cases_where(~condition & died, count).alias("neg_died"),
            _count_cases_where(condition & died, count).alias("pos_died"),
        )
        for name, condition in conditions.items()
    ]
    counts = df.agg(array(*count_structs).alias("tallies")).select(inline("tallies"))
    rate_exprs = (
        _percent(f"{group}_died", f"n_{group}").alias(f"{group}_rate_pct")
        for group in ("neg", "pos")
    )
    return counts.select(name_col, "n_neg", "n_pos", *rate_exprs)


def rate_pivot(
    df: DataFrame,
    group_col: str,
    pivot_col: str,
    prefixes: Mapping[str, str],
    count: str | None = None,
) -> DataFrame:
    """Pivot case counts and outcome rates per non-null `group_col` value on the `pivot_col` values in `prefixes`.

    Each pivot value produces the columns `<prefix>_n` and `<prefix>_rate_pct`, both null for an empty cell.
    """
    case_count = row_count(count)
    count_exprs, rate_exprs = [], []
    for value, prefix in prefixes.items():
        cell_count = when(col(pivot_col) == value, case_count)
        count_exprs.append(F.sum(cell_count).alias(f"{prefix}_n"))
        rate_exprs.append(
            (100.0 * F.sum(cell_count * col("label")) / F.sum(cell_count)).alias(
                f"{prefix}_rate_pct"
            )
        )
    return (
        df.dropna(subset=[group_col])
        .filter(col(pivot_col).isin(*prefixes))
        .groupBy(group_col)
        .agg(*count_exprs, *rate_exprs)
    )


def outcome_crosstab(
    df: DataFrame, titles: Mapping[str, str], count: str | None = None
) -> DataFrame:
    """Count survivors and deaths for each value of each column in `titles`, reporting null as 'missing'."""
    unpivoted_df = _unpivot(
        df, {title: null_as_category(name) for name, title in titles.items()}, "marker"
    )
    return unpivoted_df.groupBy("marker", "value").agg(
        _count_cases_where(col("label") == 0, count).alias("survived"),
        _count_cases_where(col("label") == 1, count).alias("died"),
    )


def pairwise_outcome_rates(
    df: DataFrame, valid_values: Mapping[str, Sequence]
) -> DataFrame:
    """Compute the outcome rate for every pair of columns and every combination of their valid values."""
    cleaned_cols = [
        when(col(name).isin(*values), col(name).cast("string")).alias(name)
        for name, values in valid_values.items()
    ]
    pair_structs = ", ".join(
        f"struct('{a}' AS marker_a, '{b}' AS marker_b, `{a}` AS value_a, `{b}` AS value_b)"
        for a, b in combinations(valid_values, 2)
    )
    # Aggregate first, so column pairs are exploded for the few distinct combinations rather than for every case.
    return (
        count_combinations(df, [*cleaned_cols, "label"])
        .selectExpr("label", "cases", f"inline(array({pair_structs}))")
        .dropna(subset=["value_a", "value_b"])
        .groupBy("marker_a", "marker_b", "value_a", "value_b")
        .agg(F.expr("sum(cases) AS n"), F.expr("sum(cases * label) AS died"))
        .withColumn("rate_pct", _percent("died", "n"))
    )


def _count_cases_where(condition: Column, count: str | None) -> Column:
    if count is None:
        return count_if(condition)
    return coalesce(F.sum(when(condition, col(count))), lit(0))


def _percent(numerator: str, denominator: str) -> Column:
    return F.expr(f"try_divide(100D * {numerator}, {denominator})")


def _unpivot(
    df: DataFrame, value_exprs: Mapping[str, Column], name_col: str
) -> DataFrame:
    entries = (
        struct(lit(name).alias(name_col), expr.alias("value"))
        for name, expr in value_exprs.items()
    )
    return df.select("*", inline(array(*entries)))
