"""Sharding over a fixed set of virtual slots, using only DataFrame operations.

Each record hashes to a stable virtual slot. A small, versioned map assigns slots to shards so that the shards
are nearly equal in bytes. When the data or the number of shards changes, the map is rebalanced, and only the
records in reassigned slots have to move.
"""

import bisect
import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from cohortspark.llm.frames import column, text_or_empty
from cohortspark.runtime import materialize_columnar, new_work_folder
from cohortspark.sources.outputs import Output

VIRTUAL_SLOTS = 4096
NUMBERING_BUCKETS = 2**14


@dataclass(frozen=True)
class SlotMap:
    """Mapping from each virtual slot to one of `shards` shards.

    `scattered` lists skewed slots whose records would exceed the mean shard size. Those records are rehashed by id.
    """

    owners: list[int | None]
    shards: int = 0
    version: int = 0
    scattered: list[int] = field(default_factory=list)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest version of the map from `folder`."""
        return cls(**Output(spark, folder).read_document())

    def rebalanced(
        self, loads: Sequence[int], num_shards: int, tolerance: float = 0.01
    ) -> Self:
        """Return a copy of the map rebalanced for `loads`, the size of each slot in bytes.

        Unassigned slots go to the least loaded shard, largest first. Slots then move from the most loaded shard to
        the least loaded, until the two differ by at most `tolerance` times the mean or no move narrows the gap.
        """
        shard_slots = [[] for _ in range(num_shards)]
        unassigned = []
        for load, slot in sorted(zip(loads, range(len(loads)))):
            owner = self.owners[slot]
            (
                unassigned
                if owner is None or owner >= num_shards
                else shard_slots[owner]
            ).append((load, slot))
        totals = [sum(load for load, _ in slots) for slots in shard_slots]

        heap = sorted((totals[shard], shard) for shard in range(num_shards))
        for load, slot in reversed(unassigned):
            # Distribute empty slots evenly so that future data is balanced too.
            shard = heap[0][1] if load else slot % num_shards
            bisect.insort(shard_slots[shard], (load, slot))
            totals[shard] += load
            if load:
                heapq.heapreplace(heap, (totals[shard], shard))

        donors = set(range(num_shards))
        max_gap = tolerance * sum(totals) / num_shards
        while donors:
            source, target = max(sorted(donors), key=totals.__getitem__), min(
                range(num_shards), key=totals.__getitem__
            )
            gap = totals[source] - totals[target]
            if gap <= max_gap:
                break
            candidates = [entry for entry in shard_slots[source] if 0 < entry[0] < gap]
            if not candidates:
                donors.remove(source)
                continue
            best_entry = min(candidates, key=lambda entry: abs(2 * entry[0] - gap))
            shard_slots[source].remove(best_entry)
            shard_slots[target].append(best_entry)
            totals[source] -= best_entry[0]
            totals[target] += best_entry[0]

        owners = {
            slot: shard for shard, slots in enumerate(shard_slots) for _, slot in slots
        }
        return replace(
            self, owners=[owners[slot] for slot in range(len(loads))], shards=num_shards
        )

    def slot_of(self, group_hash: Column, id_hash: Column) -> Column:
        """Return a record's virtual slot from `group_hash`, falling back to `id_hash` for skewed slots."""
        group_slot, id_slot = (
            pmod(value, lit(len(self.owners))).cast("int")
            for value in (group_hash, id_hash)
        )
        return when(group_slot.isin(self.scattered), id_slot).otherwise(group_slot)

    def shard_of(self, slot: Column) -> Column:
        """Look up the shard assigned to a virtual slot."""
        return get(from_json(lit(str(self.owners)), "array<int>"), slot)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    map_folder: str | None = None,
    slots: int = VIRTUAL_SLOTS,
    carry: Sequence[Column] = (),
    group_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `size` (UTF-8 bytes plus one), `virtual_slot`, `shard`, `position` and `map_version`.

    `position` is a contiguous, zero-based index within the shard, in deterministic pseudo-random order. Rows with
    the same `group_col` (the id by default) are co-located, unless their slot is too large for one shard. The named
    expressions in `carry` are appended as passthrough columns.

    An existing map in `map_folder` keeps its slot count and is rebalanced. If the map changes, it is saved as the
    next version. Set `slots` to many times the largest expected number of shards.

    Null or empty text has size 1, and long text is never split. Null ids have the same hash. Duplicate rows share a
    shard but get distinct positions. Other columns are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    output = Output(spark, map_folder or new_work_folder(spark, "slot-map"))
    stored_map = (
        SlotMap.load(spark, output.folder)
        if output.exists()
        else SlotMap([None] * slots)
    )
    if not 1 <= num_shards <= len(stored_map.owners):
        raise ValueError(
            f"There must be between 1 and {len(stored_map.owners)} shards."
        )
    size = (octet_length(text_or_empty(text_col)).cast("long") + 1).alias("size")
    records_df = docs.select(
        struct(column(id_col), *carry).alias("row"),
        size,
        *_hash_columns(group_col, id_col),
    )
    records_df = materialize_columnar(records_df)

    slot_map = _fitted(stored_map, records_df, num_shards)
    if slot_map != stored_map:
        slot_map = replace(slot_map, version=stored_map.version + 1)
        output.write_document(asdict(slot_map), indent=None)

    slots_df = records_df.withColumn(
        "virtual_slot", slot_map.slot_of(col("group_hash"), col("id_hash"))
    )
    assigned_df = _with_shard_position(
        slots_df.withColumn("shard", slot_map.shard_of(col("virtual_slot"))), num_shards
    )
    row_id, *passthrough_cols = (
        col("row")[name].alias(name) for name in records_df.schema["row"].dataType.names
    )
    version = lit(slot_map.version).alias("map_version")
    return assigned_df.select(
        row_id, "size", "virtual_slot", "shard", "position", version, *passthrough_cols
    )


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    folder: str,
    *,
    group_col: str | None = None,
    id_col: str = "doc_id",
) -> None:
    """Write rows to a new `folder` as Parquet, partitioned by `shard`. An existing `shard` column is replaced."""
    shard = slot_map.shard_of(slot_map.slot_of(*_hash_columns(group_col, id_col)))
    docs.withColumn("shard", shard).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(folder)


def _hash_columns(group_col: str | None, id_col: str) -> tuple[Column, Column]:
    return xxhash64(text_or_empty(group_col or id_col)).alias("group_hash"), xxhash64(
        text_or_empty(id_col)
    ).alias("id_hash")


def _fitted(slot_map: SlotMap, records_df: DataFrame, num_shards: int) -> SlotMap:
    """Mark slots larger than the mean shard size for rehashing by id, then rebalance the shards."""
    loads = _compute_slot_loads(slot_map, records_df)
    mean_shard_load = sum(loads) / num_shards
    skewed_slots = {
        slot for slot, load in enumerate(loads) if load > mean_shard_load
    } - set(slot_map.scattered)
    if skewed_slots:
        slot_map = replace(
            slot_map, scattered=sorted({*slot_map.scattered, *skewed_slots})
        )
        loads = _compute_slot_loads(slot_map, records_df)
    return slot_map.rebalanced(loads, num_shards)


def _compute_slot_loads(slot_map: SlotMap, records_df: DataFrame) -> list[int]:
    slot = slot_map.slot_of(col("group_hash"), col("id_hash"))
    loads = dict(records_df.groupBy(slot).agg(F.sum("size")).collect())
    return [loads.get(slot, 0) for slot in range(len(slot_map.owners))]


def _with_shard_position(records_df: DataFrame, num_shards: int) -> DataFrame:
    """Add `position` by numbering each shard's hash buckets in parallel. Only the bucket offsets are broadcast."""
    bucketed_df = records_df.withColumn(
        "lane", pmod(F.hash("id_hash"), lit(max(16, NUMBERING_BUCKETS // num_shards)))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("id_hash", "group_hash", "size")
    )
    numbered_df = bucketed_df.withColumn("within", row_number).join(
        broadcast(offsets_df), ["shard", "lane"]
    )
    return numbered_df.withColumn("position", expr("earlier + within - 1"))
