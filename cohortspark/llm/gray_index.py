"""Hamming distance search over 64-bit fingerprints using a Gray-order tree index (Tang et al. 2015).

Fingerprints that are adjacent in Gray order share many bits. Each node covers a range of them and stores two masks:
the bits set in all of them (`ones`) and the bits unset in all of them (`zeros`). Children inherit these bits and add
their own, so the lower bound on the distance between two nodes can only grow during traversal. Once it exceeds the
threshold, all fingerprint pairs under those nodes are pruned. There are no false negatives.

Fingerprints are grouped into blocks of bounded size. Spark traverses the levels above the blocks as DataFrames, and
tasks traverse the levels within each block pair as arrays. For a distance of 2, the cost per fingerprint is
O(log^2 n) for n fingerprints.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    col,
    collect_list,
    explode,
    expr,
    shiftright,
    struct,
)

from cohortspark.llm.components import EDGE_SCHEMA, contract_edges
from cohortspark.operators.ranking import with_row_numbers
from cohortspark.runtime import materialize_columnar, parallelism, ship_package

BLOCK_SIZE = 2**19
BLOCKS_PER_TASK = 4
UPPER_FAN_OUT_BITS = 4
PAIRS_PER_STEP = 2**14

Level = tuple[np.ndarray, np.ndarray]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges between the `fingerprint` values, which must be distinct.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    ship_package(fingerprints.sparkSession)
    blocks = materialize_columnar(_blocks(fingerprints, block_size))
    left, right = (
        blocks.selectExpr(f"block AS {side}", f"members AS {side}_members")
        for side in ("left", "right")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["left_members"], batch["right_members"])
        )
        arrays = (
            [np.frombuffer(members.as_py(), "<u8") for members in pair]
            for pair in pairs
        )
        return contract_edges(
            edges.view(np.int64)
            for pair in arrays
            for edges in find_hamming_pairs(*pair, max_distance)
        )

    return (
        find_candidate_block_pairs(blocks, max_distance)
        .join(left, "left")
        .join(right, "right")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add `rank`, the fingerprint's position in the reflected Gray code, offset to sort as a signed integer."""
    ranked = fingerprints.withColumn("rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked.withColumn("rank", expr("rank ^ shiftleft(1L, 63)"))


def find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return the block pairs (`left` <= `right`) that the upper tree levels cannot prune."""
    leaves = with_row_numbers(blocks.drop("members"), [], col("block"), "number")
    height = max(1, -(-(blocks.count() - 1).bit_length() // UPPER_FAN_OUT_BITS))
    min_distance_sql = "bit_count((a.ones & b.zeros) | (a.zeros & b.ones))"
    pairs = blocks.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right"
    )
    for level in reversed(range(height)):
        nodes = leaves.groupBy(
            shiftright("number", level * UPPER_FAN_OUT_BITS).alias("node")
        ).agg(
            bit_and("ones").alias("ones"),
            bit_and("zeros").alias("zeros"),
            F.min("block").alias("block"),
        )
        children_by_parent = nodes.groupBy(shiftright("node", UPPER_FAN_OUT_BITS)).agg(
            collect_list(struct("*"))
        )
        id_field = "node" if level else "block"
        pairs = (
            pairs.join(children_by_parent.toDF("left", "a"), "left")
            .join(children_by_parent.toDF("right", "b"), "right")
            .withColumn("a", explode("a"))
            .withColumn("b", explode("b"))
            .filter(f"a.node <= b.node AND {min_distance_sql} <= {max_distance}")
            .selectExpr(f"a.{id_field} AS left", f"b.{id_field} AS right")
        )
    return pairs


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of pairs within `max_distance` across two blocks. Pass one block twice for a self-join."""
    is_self_join = left[0] == right[0]
    height = max(len(left), len(right)).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            yield np.stack([left[a], right[b]])[:, left[a] != right[b]]
            continue
        (a_ones, a_zeros), (b_ones, b_zeros) = (
            left_levels[level - 1],
            right_levels[level - 1],
        )
        a, b = np.stack([2 * a, 2 * a + 1])[:, None], np.stack([2 * b, 2 * b + 1])[None]
        is_candidate = (
            np.bitwise_count((a_ones[a] & b_zeros[b]) | (a_zeros[a] & b_ones[b]))
            <= max_distance
        )
        is_candidate &= (a << (level - 1) < len(left)) & (b << (level - 1) < len(right))
        indices = np.flatnonzero(
            is_candidate & (a <= b) if is_self_join else is_candidate
        )
        a, b = (
            np.broadcast_to(nodes, is_candidate.shape).ravel()[indices]
            for nodes in (a, b)
        )
        for start in range(0, len(a), PAIRS_PER_STEP):
            stack.append(
                (
                    level - 1,
                    a[start : start + PAIRS_PER_STEP],
                    b[start : start + PAIRS_PER_STEP],
                )
            )


def _build_tree_levels(fingerprints: np.ndarray, height: int) -> list[Level]:
    """Build a binary tree's `ones` and `zeros` masks bottom-up. Odd-sized levels repeat their last node as padding."""
    masks = np.stack([fingerprints, ~fingerprints])
    levels = []
    for _ in range(height):
        masks = np.pad(masks, ((0, 0), (0, masks.shape[1] % 2)), "edge")
        levels.append((masks[0], masks[1]))
        masks = masks[:, ::2] & masks[:, 1::2]
    return levels


def _blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Split the Gray-ordered fingerprints into blocks of at most `block_size`, each identified by its first rank.

    Blocks also end where the rank prefix changes, so that their masks cover many bits except in dense regions.
    """
    num_blocks = fingerprints.count() // block_size
    num_partitions = max(
        parallelism(fingerprints.sparkSession), num_blocks // BLOCKS_PER_TASK
    )
    sorted_df = (
        with_gray_rank(fingerprints)
        .repartitionByRange(num_partitions, "rank")
        .sortWithinPartitions("rank")
    )
    suffix_bits = 64 - max(1, num_blocks.bit_length())

    def split_by_prefix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in filter(len, batches):
            rows = np.stack([batch["rank"], batch["fingerprint"]], axis=1)
            for run in np.split(
                rows, np.flatnonzero(np.diff(rows[:, 0] >> suffix_bits)) + 1
            ):
                yield run[0, 0] >> suffix_bits, run

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(split_by_prefix(batches), itemgetter(0)):
            rows = np.zeros((0, 2), np.int64)
            for _, run in runs:
                rows = np.concatenate([rows, run])
                while len(rows) > block_size:
                    yield _block(rows[:block_size])
                    rows = rows[block_size:]
            yield _block(rows)

    return sorted_df.select("rank", "fingerprint").mapInArrow(
        build_blocks, "block long, ones long, zeros long, members binary"
    )


def _block(rows: np.ndarray) -> pa.RecordBatch:
    ranks, fingerprints = rows.T
    ones = np.bitwise_and.reduce(fingerprints)
    zeros = np.bitwise_and.reduce(~fingerprints)
    packed = fingerprints.astype("<i8").tobytes()
    return pa.record_batch(
        {"block": [ranks[0]], "ones": [ones], "zeros": [zeros], "members": [packed]}
    )
