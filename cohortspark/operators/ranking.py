"""Exact running totals, row numbers and medians for groups of any size.

A window sends a whole group to one task. Here a small sample finds the groups that are too large for
that and cuts each into ranges of the sort key. Windows then run per range, and the totals of the
earlier ranges are added back. The sample only balances the work; results never depend on it.
"""

import math
import random
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
)

from cohortspark.operators.lookup import join_lookup, join_null_safe
from cohortspark.runtime import (
    collect_bounded,
    estimate_size_bytes,
    create_local_dataframe,
    parallelism,
)

MIN_RANGE_ROWS = 1_000
MAX_RANGE_ROWS = 100_000
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 20

# A first sample is drawn at a rate guessed from the table's bytes, and so much more densely to allow for the guess.
_GUESSED_ROW_BYTES = 2
_OVERSAMPLING = 8


def small_running_totals(
    rows: DataFrame, by: Sequence[str], order: str | Column, amounts: Sequence[str]
) -> DataFrame:
    """Add `<amount>_running` and `<amount>_total` with a plain window, for groups that are known to be small."""
    window = Window.partitionBy(*by).orderBy(order)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{name}_{kind}": F.sum(name).over(frames[kind])
            for name in amounts
            for kind in frames
        }
    )


def with_range_index(rows: DataFrame, key: str, longest: int) -> DataFrame:
    """Add `_position`: how many entries of the sorted array `_cuts`, at most `longest`, are at or below `key`.

    The binary search is unrolled, so that it stays inside generated code. Do not filter on the result
    before the next aggregate or join: pushing that filter down would double its size at every step.
    """
    rows = rows.withColumn("_position", lit(0))
    for bit in reversed(range(longest.bit_length())):
        passed = f"get(_cuts, _position + {2**bit - 1}) <= `{key}`"
        rows = rows.withColumn(
            "_position", expr(f"_position + IF({passed}, {2**bit}, 0)")
        )
    return rows


@dataclass(frozen=True)
class RangeBoundaries:
    """Where to cut the large groups of a table.

    `table` has a row for each such group, if there is any, and about `MAX_RANGES` cuts at most in all.
    """

    by: tuple[str, ...]
    order: str
    table: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def sample(
        cls, rows: DataFrame, by: Sequence[str], order: str, per_core: int = 2
    ) -> Self:
        """Choose cuts as if dividing `rows` into at least `per_core` ranges per core. `order` must hold no nulls."""
        sampled = defaultdict(list)
        for row in _sample_rows(rows.select(*by, order), per_core):
            key = (
                tuple(row[order].values())
                if isinstance(row[order], dict)
                else row[order]
            )
            sampled[tuple(row[name] for name in by)].append(key)

        cuts = {
            group: sorted(keys)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
            for group, keys in sampled.items()
        }
        records = [
            (*group, number, keys)
            for number, (group, keys) in enumerate(cuts.items())
            if keys
        ]
        if not records:
            return cls(tuple(by), order)
        schema = rows.select(
            *by, expr("0L AS _group"), array(order).alias("_cuts")
        ).schema
        return cls(
            tuple(by),
            order,
            create_local_dataframe(rows.sparkSession, records, schema),
            max(map(len, cuts.values())),
        )

    def assign(self, rows: DataFrame, cut_groups_only: bool = False) -> DataFrame:
        """Add `_range`, which rises with the sort key and differs between groups. It is null in an uncut group."""
        if self.table is None:
            return rows.withColumn("_range", lit(None).cast("long"))
        if self.by:
            joined = join_null_safe(
                rows,
                broadcast(self.table),
                self.by,
                "inner" if cut_groups_only else "left",
            )
        else:
            joined = rows.withColumns(
                {"_group": expr("0L"), "_cuts": self.table.select("_cuts").scalar()}
            )
        placed = with_range_index(joined, self.order, self.most_cuts)
        return placed.select(
            *rows.columns, expr(f"_group * {self.most_cuts + 1} + _position AS _range")
        )

    def running_totals(
        self,
        rows: DataFrame,
        amounts: Sequence[str],
        descending: bool = False,
        unreduced: DataFrame | None = None,
    ) -> DataFrame:
        """Add, for each amount, `<amount>_running` up to and including the row, and the group's `<amount>_total`.

        `rows` hold no sort key twice in a group. If they are sums of other rows, passing those as
        `unreduced` lets the totals of the ranges come from a scan rather than from a second shuffle.
        """
        direction = desc if descending else asc
        if self.table is None:
            return small_running_totals(rows, self.by, direction(self.order), amounts)

        before = struct(
            *(expr(f"{name}_running - {name} AS {name}") for name in amounts)
        )
        overall = struct(*(expr(f"{name}_total AS {name}") for name in amounts))
        offsets = (
            self.assign(rows if unreduced is None else unreduced, cut_groups_only=True)
            .groupBy("_range")
            .agg(*(F.sum(name).alias(name) for name in amounts))
            .withColumn("_group", expr(f"_range DIV {self.most_cuts + 1}"))
            .transform(small_running_totals, ["_group"], direction("_range"), amounts)
            .select("_range", before.alias("_before"), overall.alias("_overall"))
        )
        within = small_running_totals(
            self.assign(rows), [*self.by, "_range"], direction(self.order), amounts
        )
        corrected = {}
        for name in amounts:
            corrected[f"{name}_running"] = expr(
                f"{name}_running + coalesce(_before.{name}, 0)"
            )
            corrected[f"{name}_total"] = expr(
                f"coalesce(_overall.{name}, {name}_total)"
            )
        # There is one offset row per range of a cut group: at most twice the number of cuts.
        joined = join_null_safe(within, broadcast(offsets), ["_range"])
        return joined.withColumns(corrected).drop("_range", "_before", "_overall")


def _sample_rows(rows: DataFrame, per_core: int) -> list[dict]:
    """`SAMPLES_PER_RANGE` rows for each range. The sample itself tells the row count, so one scan usually does."""

    def size_for(total: float) -> int:
        wanted = max(
            per_core * parallelism(rows.sparkSession), math.ceil(total / MAX_RANGE_ROWS)
        )
        return int(min(wanted, total // MIN_RANGE_ROWS, MAX_RANGES)) * SAMPLES_PER_RANGE

    guess = min(
        max(estimate_size_bytes(rows) // _GUESSED_ROW_BYTES, MIN_RANGE_ROWS), 2**63
    )
    most = 2 * MAX_RANGES * SAMPLES_PER_RANGE
    rate = min(1.0, min(_OVERSAMPLING * size_for(guess), most / 4) / guess)
    drawn = rows.sample(rate, seed=0).limit(most).toArrow()
    size = size_for(len(drawn) / rate)
    if (
        len(drawn) < most
        and 4 * len(drawn) >= size_for((len(drawn) + 3) / rate) - SAMPLES_PER_RANGE
    ):
        chosen = random.Random(0).sample(range(len(drawn)), min(size, len(drawn)))
        return drawn.take(chosen).to_pylist() if chosen else []
    total = rows.count()
    sample = rows.sample(min(1.0, size_for(total) / max(total, 1)), seed=0)
    return (
        collect_bounded(sample, most, "sampled sort keys")
        if size_for(total) > SAMPLES_PER_RANGE
        else []
    )


def with_row_numbers(
    rows: DataFrame,
    by: Sequence[str],
    order: Column,
    name: str,
    start: int = 0,
    like: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows without gaps, ascending by `order`, which must be unique and hold no nulls.

    `like` is sampled in place of `rows`, if the same keys can be read there more cheaply.
    """
    added = {"_order": order, "_rows": lit(1)}
    ranges = RangeBoundaries.sample(
        (rows if like is None else like).withColumns(added), by, "_order"
    )
    counted = ranges.running_totals(rows.withColumns(added), ["_rows"])
    return counted.select(
        *rows.columns, (col("_rows_running") + (start - 1)).alias(name)
    )


def compute_weighted_medians(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """The exact, interpolated `median` of `value` per group, each row counting `cases` times.

    Ranges are counted first, so that only those holding a middle value are shuffled and sorted.
    `observed` is the group's number of cases.
    """
    holds_middle = "before <= observed DIV 2 AND before + cases >= (observed + 1) DIV 2"
    place = [*by, "_range"]
    ranged = RangeBoundaries.sample(rows, by, "value", per_core=16).assign(rows)
    middle_ranges = (
        ranged.groupBy(*place)
        .agg(F.sum("cases").alias("cases"), count("*").alias("uses"))
        .transform(small_running_totals, by, "_range", ["cases"])
        .withColumns(
            {"before": expr("cases_running - cases"), "observed": col("cases_total")}
        )
        .filter(holds_middle)
        .select(*place, "before", "observed", "uses")
    )
    return (
        join_lookup(ranged, middle_ranges, place, "inner")
        .groupBy(*place, "before", "observed", "value")
        .agg(F.sum("cases").alias("cases"))
        .transform(small_running_totals, place, "value", ["cases"])
        .withColumn("before", expr("before + cases_running - cases"))
        .filter(holds_middle)
        .groupBy(*by, "observed")
        .agg(expr("min(value) / 2 + max(value) / 2 AS median"))
    )
