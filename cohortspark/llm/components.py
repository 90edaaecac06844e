"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortspark.llm.frames import with_group_aggregates
from cohortspark.runtime import materialize_columnar, ship_package

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_BATCH = 250_000


def connected_components(
    edges: DataFrame, links_per_step: int = EDGES_PER_BATCH
) -> DataFrame:
    """Reduce (`node`, `parent`) edges to one edge from each node to the minimum node in its component.

    The minimum node has no row of its own. Before each iteration, tasks contract batches of `links_per_step` edges
    in memory to speed up convergence. Each iteration is materialized, so executor loss costs at most one iteration.
    """
    ship_package(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            (np.stack([batch["node"], batch["parent"]]) for batch in batches),
            links_per_step,
        )

    while True:
        edges = materialize_columnar(edges)
        num_partitions = max(1, math.ceil(edges.count() / links_per_step))
        edges = materialize_columnar(
            edges.coalesce(num_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize_columnar(_large_star(edges)))


def contract_edges(
    edge_batches: Iterator[np.ndarray], links_per_step: int = EDGES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edge arrays of shape (2, n) into star graphs with the same connectivity."""
    buffer, count = [], 0
    for batch in edge_batches:
        for start in range(0, batch.shape[1], links_per_step):
            buffer.append(batch[:, start : start + links_per_step])
            count += buffer[-1].shape[1]
            if count >= links_per_step:
                yield _build_star_edges(np.hstack(buffer))
                buffer, count = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", "parent", {"least": (F.min, "parent")})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.unionByName(edges.toDF("parent", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("parent > node")
    return larger_neighbours.selectExpr(
        "parent AS node", "least(node, least) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        _with_min_neighbour(edges)
        .selectExpr("IF(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_parent) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
