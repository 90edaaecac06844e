"""Feature encoding: imputed and standardized numeric features, then one-hot categories, then interaction flags."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, struct, when

from cohortspark.functions.flags import Flag, with_flags
from cohortspark.functions.values import finite_or_null, indicators, is_missing
from cohortspark.models.inputs import FeatureMatrix
from cohortspark.operators.labels import require_columns
from cohortspark.operators.statistics import category_statistics, numeric_statistics

# Column names that training and validation add alongside the features.
RESERVED_NAMES = frozenset(
    {
        "label",
        "weight",
        "cases",
        "val_cases",
        "fit",
        "score",
        "uses",
        "split",
        "repeat_no",
        "fold_no",
        "fold",
    }
    | {"roles", "role", "tested", "tuning", "fitting", "is_tuning"}
)


@dataclass(frozen=True)
class Features:
    """A model's feature columns, by type. A column whose cardinality exceeds `max_categories` raises an error."""

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    flags: tuple[Flag, ...] = ()
    max_categories: int | None = None

    def __post_init__(self):
        if not self.categorical and not self.numeric:
            raise ValueError("Name at least one categorical or numeric column.")
        conflicts = RESERVED_NAMES.intersection(
            [*self.columns, *(flag.name for flag in self.flags)]
        )
        if conflicts:
            raise ValueError(
                f"Rename {', '.join(sorted(conflicts))}: training uses such a column itself."
            )

    @classmethod
    def from_record(cls, record: Mapping) -> Self:
        """Deserialize a record produced by `dataclasses.asdict`."""
        flags = (
            Flag(flag["name"], tuple(map(tuple, flag["terms"])), flag["needs_all"])
            for flag in record["flags"]
        )
        return cls(
            tuple(record["categorical"]),
            tuple(record["numeric"]),
            tuple(flags),
            record["max_categories"],
        )

    @property
    def columns(self) -> list[str]:
        """The distinct source columns that the features depend on."""
        flag_columns = (column for flag in self.flags for column, _ in flag.terms)
        return list(dict.fromkeys([*self.numeric, *self.categorical, *flag_columns]))

    def statistics(
        self, df: DataFrame, group_by: Sequence[str] = (), count_col: str | None = None
    ) -> DataFrame:
        """Compute the statistics needed to fit an `Encoder`, with one row per group and column."""
        require_columns(df, self.columns)
        if not self.categorical:
            return numeric_statistics(df, self.numeric, group_by, count_col)
        stats = category_statistics(
            df, self.categorical, group_by, count_col, self.max_categories
        )
        if self.numeric:
            return stats.unionByName(
                numeric_statistics(df, self.numeric, group_by, count_col),
                allowMissingColumns=True,
            )
        return stats

    def readable(self, df: DataFrame) -> list[Column]:
        """Return feature expressions for `Encoder.inputs`: numeric features as doubles, the rest as strings."""
        schema = df.select(*self.categorical).schema
        return [
            *(finite_or_null(name).alias(name) for name in self.numeric),
            *(
                when(~is_missing(field), col(field.name).cast("string")).alias(
                    field.name
                )
                for field in schema
            ),
            *(
                flag.condition().cast("int").cast("string").alias(flag.name)
                for flag in self.flags
            ),
        ]


class NumericInput(NamedTuple):
    """A standardized feature, (value - mean) / sd. Null, NaN and infinite values are imputed with `fill`."""

    name: str
    fill: float
    mean: float
    sd: float

    def column(self) -> Column:
        """Return the imputed and standardized feature as a column expression."""
        return (
            coalesce(finite_or_null(self.name), lit(self.fill)) - self.mean
        ) / self.sd


class CategoryInput(NamedTuple):
    """A one-hot indicator: 1 if the column's string value equals `category`, else 0. Nulls are imputed with `fill`."""

    name: str
    fill: str
    category: str


@dataclass(frozen=True)
class Encoder:
    """A model's encoded features, in order. Categories unseen in training are encoded as all zeros.

    `edges` holds each numeric feature's bin edges during training, for learners that use binning.
    """

    numeric_inputs: tuple[NumericInput, ...]
    category_inputs: tuple[CategoryInput, ...]
    edges: tuple[Sequence[float], ...] = ()

    @classmethod
    def from_statistics(cls, features: Features, statistics: Iterable[Mapping]) -> Self:
        """Build an encoder from one group's rows of `Features.statistics`. Columns with no values are skipped."""
        stats = {row["column_name"]: row for row in statistics}
        numeric = [
            NumericInput(
                name,
                stats[name]["median"],
                stats[name]["mean"],
                stats[name]["sd"] or 1.0,
            )
            for name in features.numeric
            if name in stats
        ]
        categorical = [
            CategoryInput(name, stats[name]["mode"], category)
            for name in features.categorical
            if name in stats
            for category in stats[name]["categories"]
        ]
        categorical += [CategoryInput(flag.name, "0", "1") for flag in features.flags]
        return cls(
            tuple(numeric),
            tuple(categorical),
            tuple(stats[entry.name].get("edges", ()) for entry in numeric),
        )

    @classmethod
    def from_record(cls, record: Mapping) -> Self:
        """Deserialize a record produced by `to_record`."""
        return cls(
            tuple(NumericInput(**entry) for entry in record["numeric_inputs"]),
            tuple(CategoryInput(**entry) for entry in record["category_inputs"]),
        )

    def to_record(self) -> dict:
        """Serialize to plain lists and dictionaries matching the saved model table schema."""
        return {
            "numeric_inputs": [entry._asdict() for entry in self.numeric_inputs],
            "category_inputs": [entry._asdict() for entry in self.category_inputs],
        }

    @property
    def names(self) -> list[str]:
        """The encoded feature names: the column name for numeric features, `column=category` for indicators."""
        indicator_names = (
            f"{entry.name}={entry.category}" for entry in self.category_inputs
        )
        return [*(entry.name for entry in self.numeric_inputs), *indicator_names]

    @cached_property
    def groups(self) -> np.ndarray:
        """The one-hot group index of each encoded feature, or -1 for numeric features."""
        groups = np.full(len(self.numeric_inputs) + len(self.category_inputs), -1)
        for group, (_, _, indices) in enumerate(self._lookups):
            groups[list(indices.values())] = group
        return groups

    def with_vector(
        self, df: DataFrame, features: Features, output_col: str = "features"
    ) -> DataFrame:
        """Add the flag columns and the encoded feature vector (an array of doubles), without leaving the JVM."""
        parts = [
            array(*(entry.column() for entry in self.numeric_inputs)).cast(
                "array<double>"
            )
        ]
        for column, fill, indices in self._lookups:
            parts.append(
                indicators(
                    coalesce(col("_readable")[column], lit(fill)),
                    list(indices),
                    "double",
                )
            )
        prepared_df = with_flags(df, features.flags).withColumn(
            "_readable", struct(*features.readable(df))
        )
        return prepared_df.withColumn(output_col, concat(*parts)).drop("_readable")

    def inputs(self, batch: pa.Table) -> FeatureMatrix:
        """Encode an Arrow batch of `Features.readable` columns as a feature matrix."""
        numeric = np.empty((batch.num_rows, len(self.numeric_inputs)))
        for i, entry in enumerate(self.numeric_inputs):
            numeric[:, i] = (
                batch[entry.name].fill_null(entry.fill).to_numpy() - entry.mean
            ) / entry.sd
        active_indices = np.empty((batch.num_rows, len(self._lookups)), np.int32)
        unseen = pa.scalar(-1, pa.int32())
        for group, (column, values, indices) in enumerate(self._arrow_lookups):
            active_indices[:, group] = indices.take(
                pc.coalesce(pc.index_in(batch[column], values), unseen).to_numpy()
            )
        return FeatureMatrix(numeric, active_indices, self.groups)

    @cached_property
    def _arrow_lookups(self) -> list[tuple[str, pa.Array, np.ndarray]]:
        """Per one-hot group: (column, categories plus null, their feature indices plus an unseen-value sentinel)."""
        oov = len(self.groups)
        return [
            (
                column,
                pa.array([*vocab, None], pa.string()),
                np.array([*vocab.values(), vocab.get(fill, oov), oov]),
            )
            for column, fill, vocab in self._lookups
        ]

    @cached_property
    def _lookups(self) -> list[tuple[str, str, dict[str, int]]]:
        """Per one-hot group: (column, fill, feature index by category). A duplicate indicator starts a new group."""
        lookups, seen = defaultdict(dict), Counter()
        for index, entry in enumerate(
            self.category_inputs, start=len(self.numeric_inputs)
        ):
            lookups[entry.name, entry.fill, seen[entry]][entry.category] = index
            seen[entry] += 1
        return [
            (column, fill, indices) for (column, fill, _), indices in lookups.items()
        ]
