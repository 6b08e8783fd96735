"""Connected components by repeated local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.operators.joins import salted_join
from swimshed.workspace import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` of an undirected edge list (`a`, `b`) with its `component`, identified by a member node.

    Each task contracts connected nodes within bounded chunks of its edges. A node assigned to several
    roots creates edges between them, and these edges form the next, smaller graph. Roots are chosen by
    hash, so the graph shrinks by a constant factor per iteration even along a chain. Edges are
    range-partitioned, so those of a high-degree node are spread across tasks.
    """
    levels = []
    while True:
        seed = len(levels)
        ranked = edges.selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
        )
        schema = edges.selectExpr("a AS node", "b AS root").schema
        contract_partition = partial(_contract_chunks, edges_per_chunk=edges_per_chunk)
        roots = materialize(
            ranked.mapInArrow(contract_partition, schema), "local-roots"
        )
        levels.append(roots.groupBy("node").agg(F.min("root").alias("component")))
        root_edges = roots.join(levels[-1], "node").filter("root != component")
        bidirectional_sql = "inline(array(struct(root AS a, component AS b), struct(component AS a, root AS b)))"
        root_edges = materialize(
            root_edges.selectExpr(bidirectional_sql).distinct(), "root-links"
        )
        if root_edges.isEmpty():
            break
        edges = root_edges.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
    labels = levels.pop()
    for level in reversed(levels):
        root_mapping = (
            level.groupBy("component")
            .count()
            .join(labels.toDF("component", "merged_into"), "component")
        )
        merged = salted_join(
            level,
            materialize(root_mapping, "merged-roots"),
            "component",
            "count",
            "left",
        )
        labels = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add each row's `component`. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _contract_chunks(
    batches: Iterable[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edges_per_chunk):
            chunk.append(batch.slice(start, edges_per_chunk))
            num_edges += chunk[-1].num_rows
            if num_edges >= edges_per_chunk:
                yield _contract(pa.concat_batches(chunk))
                chunk, num_edges = [], 0
    if chunk:
        yield _contract(pa.concat_batches(chunk))


def _contract(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-ranking node it is connected to within these edges."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[node_indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(rank)
    pairs = np.argsort(rank_order)[node_indices].reshape(2, -1)
    root = np.arange(len(rank))
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch([nodes, nodes.take(root)], ["node", "root"])
