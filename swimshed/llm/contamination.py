"""Benchmark contamination detection using SimHash over sliding windows sized to the benchmark items.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012). No Python runs on the executors.

A *feature* is a shingle's 64-bit hash whose lowest four bits are replaced by its weight.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimshed.llm.frames import (
    document_key,
    literal_array,
    literal_rows,
    stored,
    with_struct_fields,
    with_findings,
)
from swimshed.llm.spans import let, prefix_scan, total
from swimshed.workspace import materialize_lookup, repartition_by_keys

_MAX_WEIGHT = 15
_MIN_SEGMENT_LENGTH = 256
# Maximum size of the Bloom filter of benchmark shingles, in 64-bit words (2 MB).
_MAX_BLOOM_FILTER_WORDS = 1 << 18


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    ngram: int = 5,
    radius: int = 17,
    blocks: int = 6,
) -> DataFrame:
    """Add `matches` (item_id, first_word, n_words, similarity) against the benchmark `text`, and a `contaminated` flag.

    Each window has the same word count as the item, or covers the whole document if that is shorter. A window matches
    if the 64-bit fingerprints are within Hamming distance `radius` and the weighted Jaccard similarity of the shingle
    multisets is at least `threshold`. Shingles are weighted by inverse item frequency. The best window is reported
    for each item, with ties going to the earliest. Words are case-insensitive runs of letters and digits, and texts
    are never truncated. Documents and items that are null or have fewer than `ngram` words never match.
    """
    item_shingles = benchmark.select(
        "item_id", _hash_shingles(ngram).alias("shingles")
    ).distinct()
    item_shingles = stored(
        item_shingles.withColumn("item", F.xxhash64("item_id", "shingles")),
        "item-shingles",
    )
    occurrences = item_shingles.selectExpr(
        "item", "item_id", "size(shingles) AS size", "explode(shingles) AS hash"
    )
    n_items, min_size, max_size = occurrences.agg(
        F.count_distinct("item"), F.min("size"), F.max("size")
    ).first()
    vocabulary = materialize_lookup(
        _build_vocabulary(occurrences, n_items), "item-vocabulary"
    )
    items = materialize_lookup(_fingerprint_items(occurrences, vocabulary), "items")

    # Out-of-vocabulary shingles get the maximum weight, so at least a `threshold` fraction of a matching window's
    # shingles must occur in the benchmark. Windows with less overlap can be pruned before fingerprinting.
    stride = max(_MIN_SEGMENT_LENGTH, 4 * (max_size or 0))
    segments = _extract_candidate_segments(
        docs,
        _build_bloom_filter(vocabulary),
        ngram,
        threshold,
        stride,
        min_size or 1,
        max_size or 1,
    )
    segments = stored(_add_weighted_features(segments, vocabulary), "stretches")
    windows = _fingerprint_windows(segments, threshold, stride)

    candidates = join_within_hamming_radius(
        windows, items.select("item", "size", "fingerprint"), radius, blocks
    )
    best_windows = _verify_candidates(candidates, segments, items, threshold)
    matches = best_windows.selectExpr(
        "key", "item_id", "first_word", f"size + {ngram - 1} AS n_words", "similarity"
    )
    return with_findings(docs, matches, "matches").withColumn(
        "contaminated", F.size("matches") > 0
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join each window once to every item of the same `size` whose `fingerprint` is within Hamming distance `radius`.

    By the pigeonhole principle, at least one fingerprint block differs in at most `radius // blocks` bits. Items are
    indexed under every such variant of each block, so no match is missed. Pairs are deduplicated by keeping only the
    first matching block.
    """
    block_radius = radius // blocks
    block_bits = [
        [1 << bit if bit < 63 else -(1 << bit) for bit in range(block, 64, blocks)]
        for block in range(blocks)
    ]
    masks = literal_array(map(sum, block_bits), "long")
    flips = [
        {"block": block, "flip": sum(flipped)}
        for block in range(blocks)
        for n_flips in range(block_radius + 1)
        for flipped in combinations(block_bits[block], n_flips)
    ]
    variants = literal_rows(flips, "block: int, flip: long")
    block_value = F.col("fingerprint").bitwiseAND(masks[F.col("block")])
    index = (
        items.select("*", variants)
        .withColumn("value", block_value.bitwiseXOR(F.col("flip")))
        .drop("flip")
    )
    index = materialize_lookup(
        index.withColumnRenamed("fingerprint", "item_fingerprint"), "hamming-index"
    )
    probes = windows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    ).withColumn("value", block_value)
    diff_bits = F.expr("fingerprint ^ item_fingerprint")
    block_matches = F.transform(
        masks, lambda mask: F.bit_count(diff_bits.bitwiseAND(mask)) <= block_radius
    )
    pairs = probes.join(index, ["size", "block", "value"]).filter(
        F.bit_count(diff_bits) <= radius
    )
    return pairs.filter(
        F.array_position(block_matches, True) == F.col("block") + 1
    ).drop("block", "value", "item_fingerprint")


def _hash_shingles(ngram: int) -> Column:
    def hash_ngrams(words: Column) -> Column:
        first_words = F.slice(words, 1, F.greatest(F.size(words) - ngram + 1, F.lit(0)))
        return F.transform(
            first_words,
            lambda word, i: F.xxhash64(word, *(words[i + k] for k in range(1, ngram))),
        )

    words = F.array_remove(
        F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), ""
    )
    return let(words, hash_ngrams)


def _encode_feature(weight: Column) -> Column:
    return F.col("hash").bitwiseAND(~_MAX_WEIGHT) + weight


def _total_weight(features: Column) -> Column:
    return total(F.transform(features, lambda feature: feature.bitwiseAND(_MAX_WEIGHT)))


def _build_vocabulary(occurrences: DataFrame, n_items: int) -> DataFrame:
    """Map each benchmark shingle to its IDF-weighted `feature` and the `sizes` of the items containing it."""
    idf = 1 - F.log(F.count_distinct("item")) / F.log(F.lit(n_items + 1))
    feature = _encode_feature(F.ceil(_MAX_WEIGHT * idf)).alias("feature")
    return occurrences.groupBy("hash").agg(
        feature, F.collect_set("size").alias("sizes")
    )


def _fingerprint_items(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each item's `size` in shingles, its `fingerprint`, and its feature multiset as `item_bag`."""
    grouped = occurrences.join(vocabulary, "hash").groupBy("item", "item_id", "size")
    features = F.col("features")
    derived_columns = {
        "fingerprint": _rolling_simhashes(features, F.col("size"))[0],
        "item_bag": _to_multiset(features),
    }
    return (
        grouped.agg(F.collect_list("feature").alias("features"))
        .withColumns(derived_columns)
        .drop("features")
    )


def _build_bloom_filter(vocabulary: DataFrame) -> Callable[[Column], Column]:
    """Build a Bloom filter of benchmark shingles and return its membership predicate, which may give false positives."""
    n_words = min(max(vocabulary.count(), 1), _MAX_BLOOM_FILTER_WORDS)

    def get_word_index(shingle: Column) -> Column:
        return (F.shiftrightunsigned(shingle, 12) % n_words).cast("int")

    def get_bit_positions(shingle: Column) -> list[Column]:
        return [
            F.shiftright(shingle, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        ]

    first_mask, second_mask = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        for bit in get_bit_positions(F.col("hash"))
    )
    words_by_index = dict(
        vocabulary.groupBy(get_word_index(F.col("hash")))
        .agg(F.bit_or(first_mask.bitwiseOR(second_mask)))
        .collect()
    )
    bitset = literal_array(
        (words_by_index.get(index, 0) for index in range(n_words)), "long"
    )

    def might_contain(shingle: Column) -> Column:
        first_hit, second_hit = (
            F.getbit(bitset[get_word_index(shingle)], bit) == 1
            for bit in get_bit_positions(shingle)
        )
        return first_hit & second_hit

    return might_contain


def _extract_candidate_segments(
    docs: DataFrame,
    might_contain: Callable,
    ngram: int,
    threshold: float,
    stride: int,
    min_size: int,
    max_size: int,
) -> DataFrame:
    """Split each document's shingles into overlapping segments and keep those with enough Bloom filter hits.

    Each segment fully contains every window that starts within its stride.
    """

    def select_segments(shingles: Column) -> Column:
        def slice_segment(start: Column) -> Column:
            return F.struct(
                start.alias("start"),
                F.slice(shingles, start + 1, stride + max_size - 1).alias("shingles"),
            )

        min_hits = F.greatest(
            F.floor(threshold * F.least(F.size(shingles), F.lit(min_size))), F.lit(1)
        )
        segments = F.transform(
            F.sequence(F.lit(0), F.size(shingles), F.lit(stride)), slice_segment
        )
        return F.filter(
            segments,
            lambda segment: F.size(F.filter(segment.shingles, might_contain))
            >= min_hits,
        )

    return docs.select(
        document_key(), F.inline(let(_hash_shingles(ngram), select_segments))
    )


def _add_weighted_features(segments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Look up each segment's `features` and, for each feature, the `sizes` of the items containing it."""
    shingles = segments.select(
        "key", "start", F.posexplode("shingles").alias("at", "hash")
    )
    feature = F.coalesce("feature", _encode_feature(F.lit(_MAX_WEIGHT))).alias(
        "feature"
    )
    sorted_shingles = F.sort_array(
        F.collect_set(F.struct("at", feature, "sizes"))
    ).alias("shingles")
    weighted = (
        shingles.join(vocabulary, "hash", "left")
        .groupBy("key", "start")
        .agg(sorted_shingles)
    )
    return weighted.selectExpr(
        "key", "start", "shingles.feature AS features", "shingles.sizes"
    )


def _fingerprint_windows(
    segments: DataFrame, threshold: float, stride: int
) -> DataFrame:
    """Compute the `offset` and `fingerprint` of candidate windows for each segment and item `size`.

    Covers every window from the first to the last that shares enough shingles with items of that size.
    """
    size = F.explode(F.array_distinct(F.flatten(F.array_compact("sizes"))))
    segments_with_size = repartition_by_keys(segments, "key", "start").withColumn(
        "size", size
    )
    length = F.least("size", F.size("features"))

    def find_candidate_offsets(cumulative_hits: Column) -> Column:
        offsets = F.sequence(
            F.lit(0), F.least(F.size("features") - length, F.lit(stride - 1))
        )
        return F.filter(
            offsets,
            lambda i: (cumulative_hits[i + length] - cumulative_hits[i]) / length
            >= threshold,
        )

    def compute_fingerprints(offsets: Column) -> Column:
        first = F.array_min(offsets)
        last = F.array_max(offsets)
        fingerprints = _rolling_simhashes(
            F.slice("features", first + 1, last - first + length), length
        )
        return F.when(
            F.size(offsets) > 0, F.arrays_zip(F.sequence(first, last), fingerprints)
        )

    cumulative_hits = prefix_scan(
        F.expr(
            "array(0) || transform(sizes, own -> IF(array_contains(own, size), 1, 0))"
        )
    )
    windows = F.inline(
        let(let(cumulative_hits, find_candidate_offsets), compute_fingerprints)
    ).alias("offset", "fingerprint")
    return segments_with_size.filter("start = 0 OR size <= size(features)").select(
        "key", "start", "size", windows
    )


def _verify_candidates(
    candidates: DataFrame, segments: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Return the `similarity` and `first_word` of the best window meeting `threshold` for each document and item."""

    def score_window(bag: Column) -> Column:
        intersection, union = (
            _total_weight(set_op(bag, "item_bag"))
            for set_op in (F.array_intersect, F.array_union)
        )
        return F.struct(
            (intersection / union).alias("similarity"),
            F.expr("start + offset AS first_word"),
        )

    windows = repartition_by_keys(candidates, "key", "start").join(
        segments.drop("sizes"), ["key", "start"]
    )
    pairs = windows.join(items.select("item", "item_id", "item_bag"), "item")
    scored = with_struct_fields(
        pairs,
        let(
            _to_multiset(F.slice("features", F.col("offset") + 1, F.col("size"))),
            score_window,
        ),
    )
    return (
        scored.filter(F.col("similarity") >= threshold)
        .groupBy("key", "item", "item_id", "size")
        .agg(
            F.expr("max_by(first_word, struct(similarity, -first_word)) AS first_word"),
            F.max("similarity").alias("similarity"),
        )
    )


def _rolling_simhashes(features: Column, length: Column) -> Column:
    """Compute the SimHash of every window of `length` features, using a rolling sum of weighted votes for each bit."""

    def to_vote(feature: Column) -> Column:
        return F.struct(
            F.xxhash64(feature).alias("bits"),
            feature.bitwiseAND(_MAX_WEIGHT).alias("weight"),
        )

    def append_bit(fingerprint: Column, vote_sum: Column) -> Column:
        return F.shiftleft(fingerprint, 1) + (vote_sum > 0).cast("long")

    def aggregate_votes(votes: Column) -> Column:
        n_steps = F.size(votes) - length

        def extend_fingerprints(fingerprints: Column, bit: Column) -> Column:
            def sum_windows(signed_weights: Column) -> Column:
                deltas = F.transform(
                    F.slice(signed_weights, length + 1, n_steps),
                    lambda incoming, i: incoming - signed_weights[i],
                )
                return prefix_scan(
                    F.concat(F.array(total(F.slice(signed_weights, 1, length))), deltas)
                )

            signed_weights = F.transform(
                votes, lambda vote: vote.weight * (2 * F.getbit(vote.bits, bit) - 1)
            )
            return F.zip_with(
                fingerprints, let(signed_weights, sum_windows), append_bit
            )

        return F.aggregate(
            F.sequence(F.lit(63), F.lit(0)),
            F.array_repeat(F.lit(0).cast("long"), n_steps + 1),
            extend_fingerprints,
        )

    return let(F.transform(features, to_vote), aggregate_votes)


def _to_multiset(features: Column) -> Column:
    """Encode a multiset of features as distinct values by tagging duplicates with their occurrence index."""

    def tag_duplicates(sorted_features: Column) -> Column:
        def tag_feature(feature: Column, i: Column) -> Column:
            occurrence = F.when(
                F.get(sorted_features, i - 1) == feature,
                i + 1 - F.array_position(sorted_features, feature),
            ).otherwise(0)
            return feature.bitwiseXOR(occurrence * (_MAX_WEIGHT + 1))

        return F.transform(sorted_features, tag_feature)

    return let(F.sort_array(features), tag_duplicates)
