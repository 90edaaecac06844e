"""Column expressions for handling missing values and encoding raw strings as 0/1."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    from_json,
    isnan,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def parse_binary(value: Column) -> Column:
    """Parse '0' or '0.0' as 0 and '1' or '1.0' as 1. Return null for any other string."""
    return when(value.isin("0", "0.0"), 0).when(value.isin("1", "1.0"), 1)


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = col(col_name).cast("double")
    return when(F.abs(value) < float("inf"), value)


def is_missing(field: StructField) -> Column:
    """Return whether a column is null or NaN. No string counts as missing, including the empty string."""
    if isinstance(field.dataType, DoubleType | FloatType):
        return isnull(field.name) | isnan(field.name)
    return isnull(field.name)


def null_as_category(col_name: str, category: str = "missing") -> Column:
    """Cast the column to string, replacing nulls with `category`."""
    return coalesce(col(col_name).cast("string"), lit(category))


def indicators(value: Column, categories: Sequence[str], dtype: str) -> Column:
    """One-hot encode `value` as an array of SQL type `dtype`. Values not in `categories` encode as all zeros.

    Uses one lookup and one slice of a constant array, so the expression tree does not grow with the category count.
    """
    size = len(categories)
    position = coalesce(
        array_position(from_json(lit(json.dumps(categories)), "array<string>"), value),
        lit(0),
    )
    pattern = expr(
        f"CAST(concat(array_repeat(0, {size}), array(1), array_repeat(0, {size})) AS array<{dtype}>)"
    )
    return F.slice(pattern, (size + 2 - position).cast("int"), size)


def row_count(count_col: str | None) -> Column:
    """Return the number of cases per row: `count_col` for pre-aggregated rows, otherwise 1."""
    return col(count_col) if count_col else lit(1)
