"""Compute depths and subtree sums from parent links, vectorized over an Arrow batch of sessions.

Pointer doubling traverses a chain of n spans in log n array passes without materializing
ancestor-descendant pairs. Parent links may contain cycles.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_PARENT = -1


def _find_cycles(parent: np.ndarray, n_passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes that are on a cycle and, for each, the lowest node index in its cycle."""
    ancestor = parent.copy()
    min_node = np.arange(len(parent))
    for _ in range(n_passes):
        active = np.flatnonzero(ancestor != NO_PARENT)
        min_node[active] = np.minimum(min_node[active], min_node[ancestor[active]])
        ancestor[active] = ancestor[ancestor[active]]
    # A path that has not ended after more steps than its session has nodes must be in a cycle.
    cycle_nodes = np.unique(ancestor[ancestor != NO_PARENT])
    return cycle_nodes, min_node[cycle_nodes]


def aggregate_subtrees(
    parent: np.ndarray, values: np.ndarray, max_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's ancestor count and the sum of ``values`` over it and its descendants.

    ``max_nodes`` is an upper bound on the size of any connected component.
    """
    n_passes = max_nodes.bit_length()
    cycle_nodes, cycle_roots = _find_cycles(parent, n_passes)
    # Break each cycle by pointing its nodes at its lowest node. These links add no depth.
    ancestor = parent.copy()
    ancestor[cycle_nodes] = np.where(cycle_nodes == cycle_roots, NO_PARENT, cycle_roots)
    depth = (parent != NO_PARENT).astype(np.int64)
    depth[cycle_nodes] = 0
    np.add.at(depth, cycle_roots, cycle_nodes != cycle_roots)

    totals = values.copy()
    for _ in range(n_passes):
        active = np.flatnonzero(ancestor != NO_PARENT)
        active_ancestors = ancestor[active]
        np.add.at(totals, active_ancestors, totals[active])
        depth[active] += depth[active_ancestors]
        ancestor[active] = ancestor[active_ancestors]
    totals[cycle_nodes] = totals[cycle_roots]
    return depth, totals


def subtree_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield subtree totals per distinct call from ``session_id`` and ``calls`` (ID, parent, cost)."""
    for batch in batches:
        calls = pc.list_flatten(batch["calls"])
        if len(calls) == 0:
            continue
        call_counts = pc.list_value_length(batch["calls"]).fill_null(0).to_numpy()
        session_idx = np.repeat(np.arange(len(call_counts)), call_counts)

        # Encode (session, call ID) as an integer key; np.unique keeps the first of any duplicates.
        call_ids = calls.field("call_id").dictionary_encode()
        key_offsets = session_idx * len(call_ids.dictionary)
        node_keys, first_idx = np.unique(
            key_offsets + call_ids.indices.to_numpy(), return_index=True
        )
        calls = calls.take(first_idx)
        parent_codes = (
            pc.index_in(calls.field("parent_span_id"), call_ids.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        parent_keys = key_offsets[first_idx] + parent_codes
        match_idx = np.minimum(
            np.searchsorted(node_keys, parent_keys), len(node_keys) - 1
        )
        parent = np.where(
            (parent_codes >= 0) & (node_keys[match_idx] == parent_keys),
            match_idx,
            NO_PARENT,
        )

        picodollars = np.rint(calls.field("cost").to_numpy() * 1e12)
        values = np.column_stack([np.ones(len(node_keys)), picodollars])
        depth, totals = aggregate_subtrees(parent, values, int(call_counts.max()))
        yield pa.record_batch(
            {
                "session_id": batch["session_id"].take(session_idx[first_idx]),
                "call_id": calls.field("call_id"),
                "depth": depth,
                "own_cost_usd": calls.field("cost"),
                "subtree_calls": totals[:, 0].astype(np.int64),
                "subtree_cost_usd": totals[:, 1] / 1e12,
            }
        )
