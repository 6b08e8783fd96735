"""Detect near-duplicate documents with MinHash LSH banding over word n-grams (shingles).

Based on Broder, "On the Resemblance and Containment of Documents" (1997). Candidate pairs are never materialized as
rows: identical shingle sets are deduplicated, `crowds` resolves pairs in bulk where similarity bounds suffice, and the
rest are compared in tiles of bounded size that emit only link counts and a spanning forest.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.llm.batches import extend_hash, map_texts
from swimshed.llm.crowds import find_linked_groups, find_isolated_nodes
from swimshed.llm.frames import (
    MAX_ID,
    document_key,
    stored,
    unique_column_name,
    with_struct_fields,
)
from swimshed.llm.shingle_sets import (
    SHINGLES_PER_STEP,
    Similarity,
    find_component_roots,
)
from swimshed.operators.components import with_component
from swimshed.operators.joins import salted_join
from swimshed.workspace import repartition_by_keys

# Each set counts as at least this many shingles when sizing blocks, which bounds the number of sets per block.
_MIN_WEIGHT = 500


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the (bands, rows per band) that reach `recall` at `threshold` with the fewest false positives."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def link_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add `n_links`, the number of other documents linked to this one, and `class_id`.

    A class is a connected component of the link graph, identified by its smallest `doc_id`.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    linked = _find_linked_documents(docs, similarity, count_links=True)
    linked = linked.select("key", F.struct("first", "n_links")).toDF(
        key_col, result_col
    )
    columns = {
        "class_id": F.nullif(
            F.coalesce(f"{result_col}.first", key_col).doc_id, F.lit(MAX_ID)
        ),
        "n_links": F.coalesce(f"{result_col}.n_links", F.lit(0)),
    }
    return (
        docs.withColumn(key_col, document_key())
        .join(linked, key_col, "left")
        .withColumns(columns)
        .drop(key_col, result_col)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each class, deduplicating that row if it is repeated."""
    key_col = unique_column_name(docs, "key")
    duplicates = (
        _find_linked_documents(docs, similarity, count_links=False)
        .filter("key != first")
        .select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(duplicates, key_col, "left_anti")
        .drop(key_col)
    )


def _find_linked_documents(
    docs: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return each linked document's `key`, the `first` key of its class and, if `count_links` is set, `n_links`."""
    bands, rows = choose_banding(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )
    odd_multipliers = (
        np.random.default_rng(0).integers(
            2**32, size=(bands * rows, 1), dtype=np.uint32
        )
        | 1
    )
    compute_sketch = partial(
        _compute_minhash_sketch, similarity, bands, odd_multipliers
    )
    texts = docs.select(document_key(), "text")
    sketched = with_struct_fields(
        texts,
        map_texts(compute_sketch, "digest binary, n_shingles int, buckets array<long>"),
    )
    sketches = stored(
        sketched.drop("text").filter("n_shingles > 0").distinct(), "sketches"
    )
    shared_columns = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
    deduplicated = sketches.groupBy("digest").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), *shared_columns
    )
    shingle_sets = stored(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )
    classes = _build_duplicate_classes(
        shingle_sets,
        stored(_compute_links(shingle_sets, texts, similarity, count_links), "links"),
    )
    linked = salted_join(sketches.select("digest", "key"), classes, "digest", "copies")
    return linked if count_links else linked.drop("n_links")


def _compute_links(
    shingle_sets: DataFrame, texts: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return rows of `node`, a `root` in the same component, and partial `links` counts to be summed per node."""
    members = _find_shared_buckets(
        shingle_sets.select("node", F.explode("buckets").alias("bucket"))
    )
    candidate_sets = shingle_sets.select("node", "key", "copies", "n_shingles").join(
        members, "node", "left_semi"
    )
    candidate_texts = (
        texts.dropDuplicates(["key"])
        .join(candidate_sets, "key")
        .withColumn("text", F.make_valid_utf8("text"))
    )
    candidates = stored(candidate_texts.drop("key"), "candidates")

    members = _drop_isolated_nodes(members, candidates, similarity)
    node_groups = members.groupBy("node").agg(F.min("home").alias("home"))
    node_blocks = _assign_blocks(node_groups.join(candidates, "node"), similarity)
    oversized = node_blocks.filter("parts > 1").drop("n_shingles")
    if oversized.isEmpty():
        return _compared(
            _assign_comparison_tiles(members, node_blocks), candidates, similarity
        )

    linked_groups = find_linked_groups(
        stored(oversized.join(candidates, "node"), "crowds"),
        similarity,
        all_linked=count_links,
    )
    regrouped = node_blocks.join(linked_groups, "node", "left").withColumn(
        "home", F.expr("IF(root IS NULL, home, -1 - home)")
    )
    return _compared(
        _assign_comparison_tiles(members, _assign_blocks(regrouped, similarity)),
        candidates,
        similarity,
    ).unionByName(linked_groups)


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return (`node`, `bucket`) rows for buckets with multiple sets, plus bucket `size` and smallest node (`home`)."""
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("home")
    )
    return stored(
        salted_join(
            members, stored(buckets.filter("size > 1"), "buckets"), "bucket", "size"
        ),
        "members",
    )


def _drop_isolated_nodes(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune sets from buckets larger than a block if they cannot link there. Smaller buckets are unchanged."""
    is_large = F.col("size") > similarity.block_shingles // _MIN_WEIGHT
    large_buckets = members.filter(is_large)
    if large_buckets.isEmpty():
        return members
    large_bucket_sets = stored(
        candidates.join(large_buckets.select("node").distinct(), "node"), "crowd"
    )
    remaining = large_buckets.join(
        stored(find_isolated_nodes(large_bucket_sets, similarity), "loners"),
        "node",
        "left_anti",
    )
    return _find_shared_buckets(
        members.filter(~is_large).unionByName(remaining).select("node", "bucket")
    )


def _assign_blocks(node_groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Hash-partition each `home` group into `parts` blocks and assign every set its `block`."""
    node_groups = node_groups.select("node", "home", "n_shingles")
    n_blocks = F.ceil(
        F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))) / similarity.block_shingles
    )
    group_sizes = stored(
        node_groups.groupBy("home").agg(
            F.count("*").alias("size"), n_blocks.alias("parts")
        ),
        "home-sizes",
    )
    block = F.expr("xxhash64(home, pmod(xxhash64(node), parts))")
    return stored(
        salted_join(node_groups, group_sizes, "home", "size")
        .drop("size")
        .withColumn("block", block),
        "residents",
    )


def _assign_comparison_tiles(members: DataFrame, node_blocks: DataFrame) -> DataFrame:
    """Return each `node`, its `block`, and the tiles (`low_block`, `high_block`) in which it is compared.

    Sets are grouped by their smallest neighbour (`home`). Each set is replicated to the blocks of every group that
    shares an LSH bucket with it. A pair is therefore compared in exactly one tile, however many bands it shares, and
    a small group of near duplicates forms a single tile. A group from `find_linked_groups` has its own negative
    `home` and is not compared with itself.
    """
    member_blocks = stored(
        members.drop("home").join(node_blocks.drop("n_shingles"), "node"), "placed"
    )
    bucket_groups = stored(
        member_blocks.drop("node", "block").distinct(), "bucket-homes"
    )
    probes = member_blocks.selectExpr("bucket", "node", "block", "home AS own_home")
    targets = salted_join(probes, bucket_groups, "bucket", "size").filter(
        "home >= 0 OR home != own_home"
    )
    target_block = F.expr(
        "explode(transform(sequence(0, parts - 1), part -> xxhash64(home, part)))"
    )
    tile_keys = "least(block, host) AS low_block", "greatest(block, host) AS high_block"
    distinct_targets = targets.select("node", "block", "home", "parts").distinct()
    return distinct_targets.withColumn("host", target_block).selectExpr(
        "node", "block", *tile_keys
    )


def _compared(
    visits: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    tile_rows = visits.join(candidates.drop("n_shingles"), "node")
    tiles = repartition_by_keys(tile_rows, "low_block", "high_block").groupBy(
        "low_block", "high_block"
    )
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, similarity), "node long, root long, links long"
    )


def _build_duplicate_classes(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """For each set with duplicates or links, return the per-document link count and the `first` key of its class."""
    link_counts = shingle_sets.drop("buckets").join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    linked = link_counts.withColumn(
        "n_links", F.expr("copies - 1 + coalesce(links, 0)")
    ).filter("n_links > 0")
    members = stored(
        with_component(linked, "node", links.selectExpr("node AS a", "root AS b")),
        "class-members",
    )
    representatives = members.groupBy("component").agg(
        F.min("key").alias("first"), F.count("*").alias("size")
    )
    classes = salted_join(
        members, stored(representatives, "class-firsts"), "component", "size"
    )
    return stored(classes.select("digest", "copies", "first", "n_links"), "classes")


def _compute_minhash_sketch(
    similarity: Similarity, bands: int, multipliers: np.ndarray, text: str
) -> tuple[bytes, int, np.ndarray]:
    shingles = similarity.shingles(text)
    hashes32 = (shingles >> np.uint64(32)).astype(np.uint32) | 1
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes32), SHINGLES_PER_STEP):
        signature = np.minimum(
            signature,
            (multipliers * hashes32[start : start + SHINGLES_PER_STEP]).min(axis=1),
        )
    buckets = reduce(
        extend_hash, signature.reshape(-1, bands), np.arange(bands, dtype=np.uint64)
    )
    return (
        xxhash.xxh3_128_digest(shingles.tobytes()),
        len(shingles),
        buckets.view(np.int64),
    )


def _compare_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return each linked set's component `root` and the number of documents it links to within this tile."""
    adjacency = similarity.links(
        [similarity.shingles(text) for text in tile["text"].to_pylist()]
    )
    if tile["low_block"][0] != tile["high_block"][0]:
        block = tile["block"].to_numpy()
        adjacency &= block[:, None] != block
    nodes = tile["node"].to_numpy()
    link_counts = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        {
            "node": nodes,
            "root": nodes[find_component_roots(adjacency)],
            "links": link_counts,
        }
    ).filter(link_counts > 0)
