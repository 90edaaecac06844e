"""Partition training cases into blocks of bounded size and aggregate over those blocks."""

import math
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cohortspark.models.encoding import Encoder
from cohortspark.models.inputs import FeatureMatrix
from cohortspark.operators.copies import repeat_rows
from cohortspark.runtime import create_local_dataframe, materialize, parallelism

COUNTS = ("cases", "val_cases")

# Limit the work lost when a task fails. A task deserializes about `MAX_OPEN_BYTES` of its blocks at a time.
MAX_BLOCKS_PER_TASK = 256
MAX_OPEN_BYTES = 16 * 2**20

# Maximum partial sums per fit collected to the driver. Above this, they are pre-aggregated on the executors.
MAX_PARTIAL_SUMS = 16

Sums = dict[str, np.ndarray]

_PAYLOAD_SCHEMA = "fit bigint, payload binary"


class Block(NamedTuple):
    """Encoded subset of one fit's examples. `x` holds the distinct feature rows, and example i uses `x[row[i]]`."""

    number: int
    x: FeatureMatrix
    row: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    cases: np.ndarray
    val_cases: np.ndarray

    @classmethod
    def encode(cls, block_id: int, examples: pa.Table, encoder: Encoder) -> Self:
        """Encode examples in a deterministic order, so that a retried task trains exactly like the failed attempt.

        Examples with identical features are adjacent in the result.
        """
        x = encoder.inputs(examples)
        values = np.ascontiguousarray(np.hstack([x.numbers, x.places]))
        keys = (
            values.view(f"V{values.itemsize * values.shape[1]}").ravel()
            if values.size
            else np.zeros(len(x))
        )
        _, unique_indices, inverse_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        columns = [
            inverse_indices,
            *(examples[name].to_numpy() for name in ("label", "weight", *COUNTS)),
        ]
        order = np.lexsort(columns[::-1])
        return cls(
            block_id, x.take(unique_indices), *(column[order] for column in columns)
        )

    def by_class(self, values: np.ndarray) -> np.ndarray:
        """Sum per-example `values` into an array indexed by `[label][row of x]`."""
        return np.bincount(
            self.label * len(self.x) + self.row, values, 2 * len(self.x)
        ).reshape(2, -1)


@dataclass(frozen=True)
class StoredBlocks:
    """Blocks for a set of fits on shared storage, one per row of `table`, spread evenly over `tasks` partitions."""

    table: DataFrame
    tasks: int

    @classmethod
    def deal(
        cls,
        examples: DataFrame,
        block_counts: Mapping[int, int],
        encode: Callable[[int, int, pa.Table], Block],
    ) -> Self:
        """Partition each fit's cases into `block_counts[fit]` blocks, stored as `encode(fit, block_id, examples)`.

        An example's cases are assigned round-robin, starting at a pseudo-random block. This makes every block
        a representative sample, even if one example accounts for a third of the cohort.
        """
        spark = examples.sparkSession
        total_blocks = sum(block_counts.values())
        # Every pass waits for its last task, so give each core the same number of tasks.
        num_cores = parallelism(spark)
        num_tasks = min(
            total_blocks,
            num_cores * math.ceil(total_blocks / (num_cores * MAX_BLOCKS_PER_TASK)),
        )
        offsets = accumulate(block_counts.values(), initial=0)
        # The broadcast plan has one row per fit.
        plan = [
            (fit, num_blocks, offset)
            for (fit, num_blocks), offset in zip(block_counts.items(), offsets)
        ]
        key_cols = [name for name in examples.columns if name not in ("fit", *COUNTS)]
        assigned_df = (
            examples.join(
                broadcast(
                    create_local_dataframe(
                        spark, plan, "fit bigint, _blocks bigint, _first bigint"
                    )
                ),
                "fit",
            )
            .transform(
                repeat_rows,
                "least(greatest(cases, val_cases), _blocks)",
                "_piece",
                num_tasks,
            )
            .withColumns(
                {
                    name: expr(f"{name} DIV _blocks + int(_piece < {name} % _blocks)")
                    for name in COUNTS
                }
            )
            .withColumn(
                "_block",
                (pmod(xxhash64(*key_cols), "_blocks") + col("_piece")) % col("_blocks"),
            )
            .select(
                expr(
                    f"int((_first + _block) * {num_tasks} DIV {total_blocks}) AS _task"
                ),
                "_block",
                *examples.columns,
            )
        )

        def serialize_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            _, fit, block_id = (part.as_py() for part in key)
            return _serialize_payloads({fit: encode(fit, block_id, rows)})

        block_groups = assigned_df.repartitionById(num_tasks, "_task").groupBy(
            "_task", "fit", "_block"
        )
        return cls(
            materialize(block_groups.applyInArrow(serialize_block, _PAYLOAD_SCHEMA)),
            num_tasks,
        )

    def sum_by_fit(
        self,
        fits: Collection[int],
        summarise: Callable[[Sequence[int], Sequence[Block]], Iterable[Sums]],
    ) -> dict[int, Sums]:
        """Sum the per-block results of `summarise(fit_ids, blocks)` for each fit in `fits`."""

        def summarise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = (
                pair
                for fit_ids, blocks in _deserialize_blocks(batches)
                for pair in zip(fit_ids, summarise(fit_ids, blocks))
            )
            yield from _serialize_payloads(_sum_by_fit(summaries)).to_batches()

        def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _serialize_payloads(
                _sum_by_fit(_deserialize_payloads(batches))
            ).to_batches()

        blocks_df = self.table.filter(f"fit IN ({', '.join(map(str, fits))})")
        sums_df = blocks_df.mapInArrow(summarise_blocks, _PAYLOAD_SCHEMA)
        num_tasks = self.tasks
        while num_tasks > MAX_PARTIAL_SUMS:
            num_tasks = math.isqrt(num_tasks)
            sums_df = sums_df.repartitionById(
                num_tasks, spark_partition_id() % num_tasks
            ).mapInArrow(merge_sums, _PAYLOAD_SCHEMA)
        return _sum_by_fit(_deserialize_payloads(sums_df.toArrow().to_batches()))


def _sum_by_fit(summaries: Iterable[tuple[int, Sums]]) -> dict[int, Sums]:
    totals = {}
    for fit, sums in summaries:
        totals[fit] = (
            {name: totals[fit][name] + value for name, value in sums.items()}
            if fit in totals
            else sums
        )
    return totals


def _serialize_payloads(values_by_fit: Mapping[int, Any]) -> pa.Table:
    payloads = pa.array(
        [pickle.dumps(value) for value in values_by_fit.values()], pa.binary()
    )
    return pa.table(
        {"fit": pa.array(list(values_by_fit), pa.int64()), "payload": payloads}
    )


def _deserialize_payloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Any]]:
    for batch in batches:
        for fit, payload in zip(batch["fit"], batch["payload"]):
            yield fit.as_py(), pickle.loads(payload.as_buffer())


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Sequence[int], Sequence[Block]]]:
    for batch in filter(len, batches):
        chunk_size = max(1, len(batch) * MAX_OPEN_BYTES // batch.nbytes)
        for start in range(0, len(batch), chunk_size):
            yield tuple(zip(*_deserialize_payloads([batch.slice(start, chunk_size)])))
