"""Distributed connected components for graphs that do not fit on one machine.

Each task first contracts its local edges. Components that span partitions are then merged with the
alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
which never increases the edge count and takes a number of iterations logarithmic in the component
size. Each step is checkpointed to shared storage, so losing an executor recomputes only that step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tracecost.llm.joins import lookup_join
from tracecost.sources.storage import materialize


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node id.

    ``input_edges`` must be a materialized DataFrame with two columns of numeric node ids. The
    output omits isolated nodes and the minimum node of each component.
    """
    n_tasks = input_edges.count() // edges_per_task + 1

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.array(batch.columns))
            if sum(endpoints.shape[1] for endpoints in buffer) >= edges_per_task:
                yield _to_star_edges(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(np.hstack(buffer))

    def contract_edges(edges: DataFrame) -> DataFrame:
        star_edges = edges.coalesce(n_tasks).mapInArrow(
            contract_partition, "high long, low long"
        )
        return materialize(star_edges, "edges")

    def with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
        min_neighbours = (
            edges.groupBy("high").agg(F.min("low")).toDF(join_key, "smallest")
        )
        return lookup_join(
            edges,
            materialize(min_neighbours.coalesce(n_tasks), "neighbours"),
            join_key,
            "left",
        )

    edges = contract_edges(input_edges)
    while not _is_star_forest(edges):
        large_star_edges = with_min_neighbour(edges, "low").select(
            "high", coalesce("smallest", "low").alias("low")
        )
        small_star_edges = with_min_neighbour(large_star_edges, "high").selectExpr(
            "IF(low = smallest, high, low) AS high", "smallest AS low"
        )
        edges = contract_edges(small_star_edges.distinct())
    return edges.toDF("node", "component")


def _to_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    """Use union-find to link each node directly to the minimum node of its local component."""
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    node_idx = node_idx.reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    while np.ptp(roots := parent[node_idx], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = nodes[parent] != nodes
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent][is_leaf]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("points").alias("points")
    )
    return degrees.filter("points AND edges > 1").count() == 0
