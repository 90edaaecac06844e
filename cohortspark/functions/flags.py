"""Binary indicator features built from equality conditions on multiple columns."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Flag:
    """A named predicate over (column, value) pairs. Comparisons are null-safe, so a flag is never null."""

    name: str
    terms: tuple[tuple[str, str | int], ...]
    needs_all: bool

    @classmethod
    def all_of(cls, name: str, /, **terms: str | int) -> Self:
        """Create a flag that is 1 when every column equals its given value."""
        return cls(name, tuple(terms.items()), needs_all=True)

    @classmethod
    def any_of(cls, name: str, /, **terms: str | int) -> Self:
        """Create a flag that is 1 when at least one column equals its given value."""
        return cls(name, tuple(terms.items()), needs_all=False)

    def condition(self) -> Column:
        """Return the predicate as a boolean column."""
        conditions = (col(column).eqNullSafe(value) for column, value in self.terms)
        return reduce(operator.and_ if self.needs_all else operator.or_, conditions)


def with_flags(df: DataFrame, flags: Iterable[Flag]) -> DataFrame:
    """Add one 0/1 column per flag. Call this before filling nulls, or imputed values could set flags."""
    return df.withColumns({flag.name: flag.condition().cast("int") for flag in flags})
