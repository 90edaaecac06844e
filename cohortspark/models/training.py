"""Distributed training of many models.

Each fit's examples are partitioned into blocks of bounded size. In every training pass, each block computes partial
sums under the current parameters, Spark aggregates them, and the parameters are updated from the totals. Many fits
share each pass. A fit's blocks depend only on its own examples, never on the cluster or on other fits.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Generic, NamedTuple, Self, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark import runtime
from cohortspark.models.blocks import COUNTS, Block, StoredBlocks, Sums
from cohortspark.models.encoding import Encoder, Features
from cohortspark.models.fitted import (
    MAX_SCORING_MODELS,
    MODEL_SCHEMA,
    FittedModels,
    Model,
    ModelTable,
)
from cohortspark.operators.lookup import LookupTable

# Per-block limits on the number of examples and the number of values (rows x columns).
MAX_BLOCK_SIZE = 262_144
MAX_BLOCK_VALUES = 2**23

# Fits that share passes keep their states in memory, so they are trained in batches ("waves") of at most this size.
FITS_PER_WAVE = 500
MAX_FITS_PER_TASK = 2_000

State = TypeVar("State")


class FitSizes(NamedTuple):
    """The number of fits in a table of examples, and the minimum and maximum block count per fit."""

    fits: int
    fewest_blocks: int
    most_blocks: int


@dataclass(frozen=True)
class TrainingSets:
    """Materialised training examples with per-fit preprocessing statistics."""

    examples: DataFrame
    features: Features
    statistics: DataFrame

    @classmethod
    def prepare(cls, examples: DataFrame, features: Features) -> Self:
        """Materialise the examples and compute each fit's preprocessing statistics from its training cases only."""
        runtime.ship_package(examples.sparkSession)
        examples = (
            runtime.materialize_columnar(examples)
            if features.numeric
            else runtime.materialize(examples)
        )
        return cls(
            examples,
            features,
            features.statistics(examples.where("cases > 0"), ["fit"], "cases"),
        )

    def measure(self, blocks: Column) -> FitSizes:
        """Compute fit sizes with the `blocks` aggregate, validating that each fit has both classes and no other label."""
        fit_summary_df = self.examples.groupBy("fit").agg(
            blocks.alias("blocks"),
            expr(
                "any(cases > 0 AND label = 0) AND any(cases > 0 AND label = 1) AS two_classes"
            ),
            expr("any(label IS NULL OR label NOT IN (0, 1)) AS invalid"),
        )
        *sizes, fit_missing_class, has_invalid_labels = fit_summary_df.selectExpr(
            "count(*)",
            "min(blocks)",
            "max(blocks)",
            "min(IF(two_classes, NULL, fit))",
            "any(invalid)",
        ).first()
        if not sizes[0]:
            raise ValueError(
                "Training needs cases of both classes, but there are no cases."
            )
        if has_invalid_labels:
            raise ValueError("Every label must be 0 or 1.")
        if fit_missing_class is not None:
            raise ValueError(
                f"Training needs cases of both classes, but fit {fit_missing_class} lacks one."
            )
        return FitSizes(*sizes)

    def readable(self) -> DataFrame:
        """Project the examples to the schema that `Block.encode` expects."""
        return self.examples.select(
            "fit", *self.features.readable(self.examples), "label", "weight", *COUNTS
        )

    def encoders(self, fits: Iterable[int]) -> dict[int, Encoder]:
        """Build encoders for a small number of fits by collecting their statistics to the driver."""
        stats_by_fit = {fit: [] for fit in fits}
        stats_df = self.statistics.where(col("fit").isin(*stats_by_fit))
        for row in runtime.collect_bounded(
            stats_df,
            len(stats_by_fit) * len(self.features.columns),
            "column statistics",
        ):
            stats_by_fit[row["fit"]].append(row)
        return {
            fit: Encoder.from_statistics(self.features, rows)
            for fit, rows in stats_by_fit.items()
        }

    def train_in_tasks(
        self, train: Callable[[Block, Encoder], Model], fits: int
    ) -> DataFrame:
        """Train fits known to be single-block within tasks and return their models. `fits` is an approximate count."""
        features = self.features
        schema = to_arrow_schema(StructType.fromDDL(MODEL_SCHEMA))

        def train_group(
            key: tuple, examples: pa.Table, statistics: pa.Table
        ) -> pa.Table:
            encoder = Encoder.from_statistics(features, statistics.to_pylist())
            model = train(Block.encode(0, examples, encoder), encoder)
            return pa.Table.from_pylist(
                [{"fit": key[0].as_py(), **model.to_record()}], schema
            )

        # Examples are small but expensive to train on, so Spark must not coalesce their partitions by size.
        num_partitions = max(
            min(fits, 2 * runtime.parallelism(self.examples.sparkSession)),
            fits // MAX_FITS_PER_TASK + 1,
        )
        examples, statistics = (
            df.toDF(*df.columns).repartition(num_partitions, "fit").groupBy("fit")
            for df in (self.readable(), self.statistics)
        )
        return examples.cogroup(statistics).applyInArrow(train_group, MODEL_SCHEMA)


class BlockLearner(ABC, Generic[State]):
    """Base class for learners that train in passes over blocks. States must have a boolean `finished` attribute."""

    @abstractmethod
    def blocks(self, features: Features) -> Column:
        """Return an aggregate expression that computes a fit's block count from its examples."""

    def training_sets(self, examples: DataFrame, features: Features) -> TrainingSets:
        """Materialise the examples and compute their preprocessing statistics."""
        return TrainingSets.prepare(examples, features)

    def prepare(self, block: Block, encoder: Encoder) -> Block:
        """Preprocess a block once, before training starts."""
        return block

    @abstractmethod
    def start(self, encoder: Encoder) -> State:
        """Return the initial training state."""

    @abstractmethod
    def summarise_all(
        self, states: Sequence[State], blocks: Sequence[Block]
    ) -> Iterable[Sums]:
        """Compute the partial sums for each block in a task, given the state of its fit."""

    @abstractmethod
    def advance(self, state: State, sums: Sums) -> State:
        """Return the next state, given the aggregated sums from a pass."""

    @abstractmethod
    def model(self, state: State, encoder: Encoder) -> Model:
        """Build a model from a finished training state."""

    def fit(self, examples: DataFrame, features: Features) -> FittedModels | ModelTable:
        """Train one model per fit, collecting them to the driver if few enough. Scores are the same either way."""
        training_sets = self.training_sets(examples, features)
        sizes = training_sets.measure(self.blocks(features))
        if sizes.fits <= MAX_SCORING_MODELS:
            return FittedModels.collect(features, self.train(training_sets, sizes))
        return ModelTable(
            features, runtime.materialize_columnar(self.train(training_sets, sizes))
        )

    def fit_table(self, examples: DataFrame, features: Features) -> DataFrame:
        """Train one model per fit and return them as a DataFrame with `MODEL_SCHEMA`."""
        training_sets = self.training_sets(examples, features)
        return self.train(training_sets, training_sets.measure(self.blocks(features)))

    def train(self, training_sets: TrainingSets, sizes: FitSizes) -> DataFrame:
        """Train all fits and return their models as a DataFrame."""
        return reduce(
            DataFrame.union,
            (
                self.train_wave(training_sets, wave)
                for wave in self.waves(training_sets)
            ),
        )

    def waves(
        self, training_sets: TrainingSets, at_least: int = 1
    ) -> Iterator[dict[int, int]]:
        """Yield block counts by fit in batches of `FITS_PER_WAVE`, skipping fits with fewer than `at_least` blocks."""
        counts_df = training_sets.examples.groupBy("fit").agg(
            self.blocks(training_sets.features).alias("blocks")
        )
        has_min_blocks = is_pending = col("blocks") >= at_least
        while wave := dict(
            counts_df.where(is_pending).orderBy("fit").limit(FITS_PER_WAVE).collect()
        ):
            yield wave
            if len(wave) < FITS_PER_WAVE:
                return
            is_pending = has_min_blocks & (col("fit") > max(wave))

    def train_wave(
        self, training_sets: TrainingSets, counts: Mapping[int, int]
    ) -> DataFrame:
        """Train the fits in `counts` in shared passes and return their models as a DataFrame."""
        encoders = training_sets.encoders(counts)
        blocks = self.deal(training_sets, counts, encoders)
        states = {fit: self.start(encoder) for fit, encoder in encoders.items()}
        while not all(state.finished for state in states.values()):
            states = self.run_pass(blocks, states)
        records = [
            {"fit": fit, **self.model(state, encoders[fit]).to_record()}
            for fit, state in states.items()
        ]
        models_df = runtime.create_local_dataframe(
            training_sets.examples.sparkSession, records, MODEL_SCHEMA
        )
        # A full wave may be followed by another, so materialise its models to free memory.
        return (
            runtime.materialize(models_df)
            if len(counts) == FITS_PER_WAVE
            else models_df
        )

    def deal(
        self,
        training_sets: TrainingSets,
        counts: Mapping[int, int],
        encoders: Mapping[int, Encoder],
    ) -> StoredBlocks:
        """Partition each fit's examples into `counts[fit]` blocks, then encode and persist them."""

        def encode_block(fit: int, block_index: int, examples: pa.Table) -> Block:
            return self.prepare(
                Block.encode(block_index, examples, encoders[fit]), encoders[fit]
            )

        return StoredBlocks.deal(training_sets.readable(), counts, encode_block)

    def run_pass(
        self, blocks: StoredBlocks, states: Mapping[int, State]
    ) -> dict[int, State]:
        """Run one training pass for all unfinished fits in a single Spark job."""
        active = {fit: state for fit, state in states.items() if not state.finished}
        totals = blocks.sum_by_fit(
            active,
            lambda fits, task_blocks: self.summarise_all(
                [active[fit] for fit in fits], task_blocks
            ),
        )
        return {
            **states,
            **{fit: self.advance(state, totals[fit]) for fit, state in active.items()},
        }


class SummingLearner(BlockLearner[State]):
    """A learner whose aggregates are plain sums over examples, so its models do not depend on block partitioning.

    A single-block fit needs no cross-block aggregation, so all its passes run in one task instead of one job per pass.
    """

    @abstractmethod
    def summarise(self, state: State, block: Block) -> Sums:
        """Compute one block's partial sums for a pass."""

    def summarise_all(
        self, states: Sequence[State], blocks: Sequence[Block]
    ) -> Iterable[Sums]:
        return map(self.summarise, states, blocks)

    def blocks(self, features: Features) -> Column:
        return ceil(
            count("*") / min(MAX_BLOCK_SIZE, MAX_BLOCK_VALUES // len(features.columns))
        )

    def train(self, training_sets: TrainingSets, sizes: FitSizes) -> DataFrame:
        if sizes.most_blocks == 1:
            return training_sets.train_in_tasks(self._train_block, sizes.fits)
        model_dfs = [
            self.train_wave(training_sets, wave)
            for wave in self.waves(training_sets, at_least=2)
        ]
        if sizes.fewest_blocks == 1:
            counts_df = training_sets.examples.groupBy("fit").agg(
                self.blocks(training_sets.features).alias("n"), expr("count(*) AS uses")
            )
            single_block_fits = LookupTable.store(
                counts_df.where("n = 1").drop("n"), ["fit"]
            )
            examples, statistics = (
                single_block_fits.attach_to(df, "inner")
                for df in (training_sets.examples, training_sets.statistics)
            )
            single_block_sets = replace(
                training_sets, examples=examples, statistics=statistics
            )
            model_dfs.append(
                single_block_sets.train_in_tasks(self._train_block, sizes.fits)
            )
        return reduce(DataFrame.union, model_dfs)

    def _train_block(self, block: Block, encoder: Encoder) -> Model:
        block = self.prepare(block, encoder)
        state = self.start(encoder)
        while not state.finished:
            state = self.advance(state, self.summarise(state, block))
        return self.model(state, encoder)
