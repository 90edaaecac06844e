"""Strict CSV field parsing with regular expressions.

A field either contains no comma or double quote, or is fully quoted with inner quotes doubled. Spark's
CSV reader repairs malformed lines; these expressions detect them instead. All quantifiers are
possessive, so matching takes linear time and constant stack space regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]{1,18}+\z"
_DECIMAL_PATTERN = r"\A[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+\z"

# Ordered from narrowest to widest. A column's inferred type is the widest among its values.
VALUE_TYPES = ("empty", "integer", "decimal", "text")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the line is malformed."""
    matched = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), matched
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def value_type(value: Column) -> Column:
    """Return the index in `VALUE_TYPES` of the narrowest type that can represent the value."""
    return (
        when(value.isNull(), 0)
        .when(value.rlike(_INTEGER_PATTERN), 1)
        .when(value.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
