import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cohortspark.llm import queries
from cohortspark.llm.sharding import SlotMap, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, counted, documents


def assert_contiguous_positions(shards, positions) -> None:
    assert Counter(zip(shards, positions)) == Counter(
        (shard, position)
        for shard, size in Counter(shards).items()
        for position in range(size)
    )


def shard_skew_ratio(assignments) -> float:
    sizes = assignments.groupby("shard")["size"].sum()
    return sizes.max() / sizes.mean()


def test_rebalancing_keeps_data_movement_near_minimum():
    loads = [random.Random(slot).randrange(1_000) for slot in range(4_096)]
    initial_map = SlotMap([None] * 4_096).rebalanced(loads, 16)
    assert initial_map.rebalanced(loads, 16) == initial_map
    for n_shards in (15, 17):
        resized_map = initial_map.rebalanced(loads, n_shards)
        shard_loads = np.bincount(resized_map.owners, loads)
        moved_load = sum(
            load
            for load, old, new in zip(loads, initial_map.owners, resized_map.owners)
            if old != new
        )
        assert (
            len(shard_loads) == n_shards
            and np.ptp(shard_loads) <= 0.01 * shard_loads.mean()
        )
        assert moved_load <= 1.05 * sum(loads) / max(n_shards, 16)


def test_oversized_slot_does_not_block_rebalancing():
    assert np.bincount(
        SlotMap([0] + [1] * 8).rebalanced([100] + [1] * 8, 3).owners
    ).tolist() == [1, 4, 4]


def test_slot_map_version_increments_only_on_change(spark, tmp_path):
    docs = documents(spark, [(doc_id, "x" * (doc_id % 50)) for doc_id in range(4_000)])
    folder = f"{tmp_path}/map"
    runs = (assign_shards(docs, n_shards, map_folder=folder) for n_shards in (4, 4, 5))
    initial, rerun, resized = (
        assignments.toPandas().set_index("doc_id").sort_index() for assignments in runs
    )
    assert (
        initial.equals(rerun)
        and set(initial.map_version) == {1}
        and set(resized.map_version) == {2}
    )
    assert (initial.virtual_slot == resized.virtual_slot).all() and (
        initial.shard != resized.shard
    ).mean() < 0.22
    assert shard_skew_ratio(resized) < 1.01

    write_shards(docs, SlotMap.load(spark, folder), f"{tmp_path}/shards")
    assert counted(
        spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard"
    ) == Counter(resized.shard.items())


def test_group_is_colocated_unless_larger_than_shard(spark):
    rows = [
        (doc_id, f"text {doc_id % 900:03}" if doc_id % 3 else "hot text")
        for doc_id in range(9_000)
    ]
    assignments = assign_shards(documents(spark, rows), 8, group_col="text").toPandas()
    shards_per_text = assignments.groupby(
        assignments.doc_id.map(dict(rows))
    ).shard.nunique()

    assert shard_skew_ratio(assignments) < 1.01
    assert shards_per_text.pop("hot text") == 8 and (shards_per_text == 1).all()
    assert_contiguous_positions(assignments.shard, assignments.position)


def test_assigns_shard_and_position_to_all_edge_case_rows(odd_docs):
    assignments = assign_shards(odd_docs, 3)
    assert counted(assignments, "doc_id", "size") == Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert_contiguous_positions(
        *zip(*assignments.select("shard", "position").collect())
    )


def test_accepts_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 4).collect() == []
    with pytest.raises(ValueError, match="between 1 and 4096"):
        assign_shards(no_docs, 0)


def test_query_balances_sixteen_shards(spark, tables, texts):
    assignments = queries.shard_assignment(spark, tables).toPandas()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]

    assert sorted(
        zip(assignments.doc_id, assignments["size"], assignments.text_crc32)
    ) == sorted(expected)
    assert (
        set(assignments.shard) == set(range(16))
        and shard_skew_ratio(assignments) < 1.01
    )
    assert (assignments.groupby("text_crc32").shard.nunique() == 1).all()
    assert_contiguous_positions(assignments.shard, assignments.slot)
