"""Lookup joins that add per-group values to rows, handling data skew and millions of distinct keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    equal_null,
    octet_length,
    struct,
    to_json,
)

from cohortspark.runtime import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS = 10_000


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join (null matches null), keeping only the copy of the join keys from `df`."""
    if not on:
        raise ValueError(
            "Name at least one key column; for a single group, add a constant one."
        )
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_conditions = [equal_null(name, alias) for name, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with one row per key, whose estimated size determines the join strategy.

    If it fits in `MAX_BROADCAST_BYTES`, `hot` holds the entire table and is broadcast. Otherwise only the most
    frequent keys are broadcast, and the remaining rows, no longer skewed, are shuffle-joined with `whole`.
    """

    on: Sequence[str]
    hot: DataFrame
    whole: DataFrame | None

    @classmethod
    def store(cls, table: DataFrame, on: Sequence[str]) -> Self:
        """Materialize `table`, whose `uses` column estimates how many rows will join to each key."""
        table = materialize(table)
        row_bytes = octet_length(to_json(struct("*")))
        total_bytes, max_row_bytes = table.agg(
            F.sum(row_bytes), F.max(row_bytes)
        ).first()
        if total_bytes is None or total_bytes <= MAX_BROADCAST_BYTES:
            return cls(on, table.drop("uses"), None)
        hot_key_limit = min(MAX_HOT_KEYS, MAX_BROADCAST_BYTES // max_row_bytes)
        return cls(
            on,
            materialize(
                table.orderBy(desc("uses"), *on).limit(hot_key_limit).drop("uses")
            ),
            table.drop("uses"),
        )

    def attach_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup columns to `df` with a left or inner join."""
        if self.whole is None:
            return join_null_safe(df, broadcast(self.hot), self.on, how)
        hot_df = join_null_safe(df, broadcast(self.hot), self.on, "inner")
        remaining_df = join_null_safe(
            df, broadcast(self.hot.select(*self.on)), self.on, "left_anti"
        )
        return hot_df.unionByName(
            join_null_safe(remaining_df, self.whole.hint("merge"), self.on, how)
        )


def join_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize `table` as a `LookupTable` and join it to `df`."""
    return LookupTable.store(table, on).attach_to(df, how)
