"""Exact pruning for hot buckets, where a very large number of distinct shingle sets collide in a MinHash band.

Hot buckets are caused by boilerplate shared across unrelated texts, or by near-duplicates of one text. A single pass
identifies the sets that cannot match any other in the bucket and those guaranteed to be in the same cluster. Only
the remaining sets need pairwise comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.llm.batches import map_texts
from swimshed.llm.frames import stored, with_struct_fields
from swimshed.llm.shingle_sets import Similarity, find_component_roots
from swimshed.operators.joins import salted_join, with_group_aggregates
from swimshed.workspace import repartition_by_keys

# Number of sets sampled to build a bucket's consensus set by majority vote. An unrepresentative sample leaves more
# pairs to compare but does not affect the result.
_NUM_REFERENCE_SETS = 7


def find_isolated_nodes(bucket: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `node` of each set with too many unshared shingles to match any other set in `bucket`."""
    shingles = map_texts(
        lambda text: (similarity.shingles(text).view(np.int64),), "shingles array<long>"
    )
    node_shingles = with_struct_fields(bucket.select("node", "text"), shingles).select(
        "node", F.explode("shingles").alias("shingle")
    )
    shingle_counts = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("owners"), F.min("node").alias("node")
    )
    unshared_counts = (
        shingle_counts.filter("owners = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    node_stats = unshared_counts.join(bucket.select("node", "n_shingles"), "node")
    return node_stats.filter(
        F.expr("(n_shingles - n_private) / n_shingles") < similarity.threshold
    ).select("node")


def find_linked_groups(
    buckets: DataFrame, similarity: Similarity, all_linked: bool
) -> DataFrame:
    """Find the group of sets in each `home` bucket that can skip pairwise comparison with each other.

    Returns `node`, the group's `root`, and `links`, the number of documents in the group's other sets. With
    `all_linked`, each group is a clique; otherwise it only has to be connected, which admits more sets. Every `block`
    of a bucket is evaluated against the same small sample of reference sets.
    """
    sampled_nodes = F.array_distinct(
        F.array(
            *(
                F.min_by("node", F.xxhash64("node", F.lit(k)))
                for k in range(_NUM_REFERENCE_SETS)
            )
        )
    )
    reference_nodes = (
        buckets.groupBy("home")
        .agg(sampled_nodes.alias("nodes"))
        .select(F.explode("nodes").alias("node"))
    )
    references = stored(
        buckets.join(reference_nodes, "node").drop("block"), "witnesses"
    )
    block_references = salted_join(
        buckets.select("home", "block").distinct(), references, "home", "parts"
    )
    combined = buckets.withColumn("is_witness", F.lit(False)).unionByName(
        block_references.withColumn("is_witness", F.lit(True))
    )
    blocks = repartition_by_keys(combined, "block").groupBy("block")
    schema = "node long, home long, copies long"
    members = blocks.applyInArrow(
        lambda block: _select_linked_group(block, similarity, all_linked), schema
    )
    groups = with_group_aggregates(
        members,
        "home",
        "size",
        F.min("node").alias("root"),
        F.sum("copies").alias("total"),
    )
    return stored(
        groups.selectExpr("node", "root", "total - copies AS links"), "families"
    )


def _select_linked_group(
    block: pa.Table, similarity: Similarity, all_linked: bool
) -> pa.Table:
    """Return the rows of `block` that belong to the linked group of its `home` bucket.

    At threshold t, sets A and B are linked if they differ in at most (|A| + |B|) (1 - t) / (1 + t) shingles. By the
    triangle inequality, this holds whenever each set S is within |S| (1 - t) / (1 + t) of the consensus set.
    """
    block = block.sort_by("node")
    shingle_sets = [similarity.shingles(text) for text in block["text"].to_pylist()]
    is_reference = block["is_witness"].to_numpy()
    reference_rows = np.flatnonzero(is_reference)
    shingles, votes = np.unique(
        np.concatenate([shingle_sets[row] for row in reference_rows]),
        return_counts=True,
    )
    consensus = shingles[2 * votes > len(reference_rows)]
    distances = np.array(
        [
            len(np.setxor1d(shingle_set, consensus, assume_unique=True))
            / len(shingle_set)
            for shingle_set in shingle_sets
        ]
    )
    if all_linked:
        is_member = distances < (1 - similarity.threshold) / (1 + similarity.threshold)
    else:
        roots = find_component_roots(similarity.links(shingle_sets))
        is_member = roots == roots[reference_rows[distances[reference_rows].argmin()]]
    return block.select(["node", "home", "copies"]).filter(is_member & ~is_reference)
