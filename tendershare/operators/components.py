"""Connected components for graphs of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tendershare.operators.joins import skew_safe_join
from tendershare.session import materialize


def connected_components(edges: DataFrame, edges_per_chunk: int = 500_000) -> DataFrame:
    """Map each ``node`` in ``edges`` (two string columns) to its ``component``, identified by an arbitrary member.

    Uses iterative graph contraction. Tasks label the local components of bounded chunks of edges. A node with several
    labels keeps one and links the others to it, and these links are the next iteration's edges. Labels are chosen in
    hash order, so even a long chain of sorted ids shrinks by a steady fraction per iteration, and the neighbours of a
    high-degree node are never gathered into one task. Converged components drop out of later iterations.
    """
    levels = []
    while True:
        ranked_edges = edges.toDF("a", "b").selectExpr(
            "a", "b", "xxhash64(a) AS rank_a", "xxhash64(b) AS rank_b"
        )
        local_labels = ranked_edges.mapInArrow(
            lambda batches: _contract_edge_chunks(batches, edges_per_chunk),
            "node string, label string",
        )
        local_labels = materialize(local_labels, "pieces")
        assignments = local_labels.groupBy("node").agg(
            expr("min(struct(xxhash64(label), label)).label AS component")
        )
        levels.append(assignments)
        label_edges = (
            skew_safe_join(local_labels, assignments, "node")
            .filter("label != component")
            .select("label", "component")
        )
        edges = materialize(label_edges.distinct(), "ties")
        if edges.isEmpty():
            break
    resolved = levels.pop()
    for level in reversed(levels):
        joined = skew_safe_join(
            level, resolved.toDF("component", "final"), "component", "left"
        )
        resolved = materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )
    return resolved


def _contract_edge_chunks(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while buffer.num_rows >= edges_per_chunk:
            yield _label_components(buffer.slice(0, edges_per_chunk))
            buffer = buffer.slice(edges_per_chunk)
    if buffer:
        yield _label_components(buffer)


def _label_components(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node in its connected component within the chunk."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices.to_numpy()] = np.concatenate(
        [edges["rank_a"], edges["rank_b"]]
    )
    order = np.argsort(ranks)
    src, dst = np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1)
    parent = np.arange(order.size)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch({"node": nodes, "label": nodes.take(parent)})
