"""Exact substring deduplication of a corpus using longest previous factors (LPF).

Based on Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications" (2008): a suffix's
longest match with an earlier suffix is at the nearest smaller position on either side of it in the suffix array.

The suffix array is built in buckets. The bucket key is the suffix's *anchor* (a minimizer): the smallest hash of any
short substring in its first `min_bytes` bytes, so suffixes that share that prefix share a bucket. Adjacent suffixes
usually have the same anchor and are shuffled together as one *segment* of text. Single-segment buckets that cannot
contain a repeat are not shuffled. Anchors are only used for bucketing: every match is verified on the bytes.
Identical texts are deduplicated up front, so only the first is sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.llm.batches import (
    chunk_slices,
    extend_hash,
    flatten_to_bytes,
    expand_ranges,
)
from swimshed.llm.frames import document_key, stored, with_struct_fields, with_findings
from swimshed.llm.spans import split_around_runs, merge_spans
from swimshed.operators.joins import salted_join
from swimshed.workspace import materialize_lookup, repartition_by_keys

_BLOCK_BYTES = 1 << 16
_SEGMENT_SUFFIXES = 256
_SORT_SUFFIXES = 4096
_MAX_SORT_SUFFIXES = 1 << 17
# The anchor length starts at a third of `min_bytes`. Each pass divides the remaining gap by this factor.
_SLACK_DIVISOR = 12

_LOCATION_COLUMNS = ["doc_id", "text_hash", "start"]
_LOCATION_SCHEMA = "doc_id long, text_hash long, start int"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_rows: int = 1000,
) -> DataFrame:
    """Add the columns `repeated` (duplicate byte ranges), `later` (those in later copies) and `kept` (remaining bytes).

    Text is processed as UTF-8 bytes. A byte is repeated if it lies in a substring of length `min_bytes` that also
    occurs elsewhere, in the same or another document. It is in a later copy if that substring occurs earlier, ordered
    by `doc_id` and position. Later copies are removed, or all copies if `keep_first` is false. Null text is treated
    as empty, and text is never truncated. Buckets with more than `bucket_rows` segments are split across tasks, which
    does not change the result.
    """
    if min(min_bytes, bucket_rows) < 2:
        raise ValueError(
            "a passage must have at least two bytes, and a bucket room for two segments"
        )
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(document_key(), data.alias("data")).filter(
        F.length("data") >= min_bytes
    )
    block_expr = f"struct(at AS start, substring(data, at + 1, {_BLOCK_BYTES + min_bytes - 1}) AS data)"
    starts_expr = f"sequence(0, length(data) - {min_bytes}, {_BLOCK_BYTES})"
    blocks = texts.selectExpr(
        "key.*", f"inline(transform({starts_expr}, at -> {block_expr}))"
    )

    duplicate_blocks = _find_duplicate_blocks(blocks)
    resolved_blocks = duplicate_blocks.filter("state = 'later'")

    # First occurrences in each part of a split bucket stay `open`. The next pass compares them using longer anchors.
    passes = []
    while not passes or not blocks.isEmpty():
        anchor_bytes = min_bytes - (2 * min_bytes // 3) // _SLACK_DIVISOR ** len(passes)
        segment_fn = partial(
            _find_anchor_segments, min_bytes, anchor_bytes, len(passes)
        )
        passes.append(
            _mark_runs(blocks, resolved_blocks, segment_fn, min_bytes, bucket_rows)
        )
        blocks = stored(
            passes[-1]
            .filter("state = 'open'")
            .select(*_LOCATION_COLUMNS, "data")
            .distinct(),
            "open-runs",
        )

    runs = (
        reduce(DataFrame.union, passes)
        .filter("state != 'open'")
        .drop("data")
        .union(duplicate_blocks)
    )
    runs = runs.selectExpr(
        "struct(doc_id, text_hash) AS key",
        "start",
        "`end`",
        "state = 'later' AS is_later",
    )
    repeated = F.col("repeated")
    spans = F.struct(
        merge_spans(repeated).alias("repeated"),
        merge_spans(F.filter(repeated, lambda run: run.is_later)).alias("later"),
    )
    pieces = split_around_runs(data, F.col("later" if keep_first else "repeated"))
    deduplicated = F.array_join(pieces.cast("array<string>"), "").cast("binary")
    return with_struct_fields(with_findings(docs, runs, "repeated"), spans).withColumn(
        "kept", deduplicated
    )


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each sorted suffix's longest match with an earlier suffix, and that suffix's index.

    `suffix_array` holds the start positions, and `lcp[i]` is the longest common prefix length of suffixes i and i + 1.
    """
    left_lcp, left_index = _previous_smaller(suffix_array, lcp)
    right_lcp, reversed_index = (
        result[::-1] for result in _previous_smaller(suffix_array[::-1], lcp[::-1])
    )
    return np.maximum(left_lcp, right_lcp), np.where(
        left_lcp >= right_lcp, left_index, len(suffix_array) - 1 - reversed_index
    )


def _previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP with the previous smaller position, and its index, using vectorised pointer jumping."""
    match_lengths = np.append(0, lcp)
    nearest = np.arange(len(suffix_array)) - 1
    active = np.arange(len(suffix_array))
    while active.size:
        active = active[
            (match_lengths[active] > 0)
            & (suffix_array[nearest[active]] >= suffix_array[active])
        ]
        skipped = nearest[active]
        match_lengths[active], nearest[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            nearest[skipped],
        )
    return match_lengths, nearest


def _find_duplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Return one run per block with an exact duplicate, marked `source` if it occurs first and `later` otherwise."""
    hashed = blocks.selectExpr(
        *_LOCATION_COLUMNS,
        "start + length(data) AS `end`",
        "unhex(sha2(data, 256)) AS digest",
    )
    digests = stored(hashed.distinct(), "block-digests")
    location = F.struct(*_LOCATION_COLUMNS)
    groups = digests.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min(location).alias("first")
    )
    duplicates = salted_join(
        digests, stored(groups.filter("copies > 1"), "block-groups"), "digest", "copies"
    )
    state = (
        F.when(location == F.col("first"), "source").otherwise("later").alias("state")
    )
    return stored(
        duplicates.select(*_LOCATION_COLUMNS, "end", state), "identical-blocks"
    )


def _mark_runs(
    blocks: DataFrame,
    resolved_blocks: DataFrame,
    segment_fn: Callable,
    min_bytes: int,
    bucket_rows: int,
) -> DataFrame:
    """Return runs of suffixes outside `resolved_blocks`, marked as a `later` copy, its `source`, or still `open`."""
    anchors = blocks.mapInArrow(
        partial(_list_anchors, segment_fn),
        f"{_LOCATION_SCHEMA}, at int, anchor long, twice boolean",
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.count("*").alias("size"),
        *(F.max(name).alias(name) for name in (*_LOCATION_COLUMNS, "at", "twice")),
    )
    anchor_stats = anchor_stats.filter(
        f"size = 1 AND NOT twice OR size > {bucket_rows}"
    )
    anchor_stats = stored(
        anchor_stats.withColumn("anchor", F.expr("IF(size > 1, anchor, NULL)")),
        "anchor-tally",
    )
    singletons = (
        anchor_stats.filter("size = 1")
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.collect_list("at").alias("alone"))
    )
    parts_expr = f"ceil(size / {bucket_rows}) AS parts"
    skewed_anchors = materialize_lookup(
        anchor_stats.filter("size > 1").selectExpr("anchor", parts_expr),
        "crowded-anchors",
    )

    extract_segments = partial(_extract_shared_segments, segment_fn, min_bytes)
    unresolved_blocks = blocks.join(
        resolved_blocks, _LOCATION_COLUMNS, "left_anti"
    ).join(singletons, _LOCATION_COLUMNS, "left")
    segments = unresolved_blocks.mapInArrow(
        extract_segments, f"{_LOCATION_SCHEMA}, anchor long, data binary"
    )
    salt = F.coalesce(1 + F.pmod(F.xxhash64(*_LOCATION_COLUMNS), "parts"), F.lit(0))
    partitioned = repartition_by_keys(
        segments.join(skewed_anchors, "anchor", "left")
        .withColumn("part", salt)
        .drop("parts"),
        "anchor",
        "part",
    )
    schema = f"{_LOCATION_SCHEMA}, `end` int, state string, data binary"
    return stored(
        partitioned.sortWithinPartitions("anchor", "part").mapInArrow(
            partial(_classify_suffixes, min_bytes), schema
        ),
        "runs",
    )


def _find_anchor_segments(
    min_bytes: int, anchor_bytes: int, seed: int, blocks: pa.Array
) -> dict[str, np.ndarray]:
    """Split blocks into runs of suffixes sharing an anchor: block `row`, offset `at`, suffix `count` and `anchor`.

    `twice` flags segments that contain their anchor more than once. Only those can contain an internal repeat.
    """
    data, offsets = flatten_to_bytes(blocks)
    hashes = _reduce_windows(data + np.uint64(256 * seed), anchor_bytes, extend_hash)
    anchors = _reduce_windows(
        hashes.view(np.int64), min_bytes - anchor_bytes + 1, np.minimum
    )
    suffix_counts = np.diff(offsets) - min_bytes + 1
    is_start = np.append(True, anchors[1:] != anchors[:-1])
    is_start[offsets[:-1]] = is_start[(offsets[:-1] + suffix_counts)[:-1]] = True
    starts = np.flatnonzero(is_start)
    segment_counts = -(-np.diff(starts, append=len(anchors)) // _SEGMENT_SUFFIXES)
    starts = np.repeat(starts, segment_counts) + _SEGMENT_SUFFIXES * expand_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    is_repeated_anchor = (
        hashes.view(np.int64)[min_bytes - anchor_bytes :] == anchors
    ) & ~is_start
    row = np.searchsorted(offsets, starts, side="right") - 1
    columns = {
        "row": row,
        "at": (starts - offsets[row]).astype(np.int32),
        "count": np.diff(starts, append=len(anchors)),
        "anchor": anchors[starts],
        "twice": np.logical_or.reduceat(is_repeated_anchor, starts),
    }
    within_block = columns["at"] < suffix_counts[row]
    return {name: column[within_block] for name, column in columns.items()}


def _reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce every sliding window of `width` values by combining two smaller, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _list_anchors(
    segment_fn: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for blocks in (
            batch[chunk] for chunk in chunk_slices(batch["data"], _BLOCK_BYTES)
        ):
            segments = segment_fn(blocks["data"])
            locations = {
                name: blocks[name].to_numpy()[segments["row"]]
                for name in _LOCATION_COLUMNS
            }
            yield pa.record_batch(
                {
                    **locations,
                    **{name: segments[name] for name in ("at", "anchor", "twice")},
                }
            )


def _extract_shared_segments(
    segment_fn: Callable, min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for blocks in (
            batch[chunk] for chunk in chunk_slices(batch["data"], _BLOCK_BYTES)
        ):
            segments, (data, offsets) = segment_fn(blocks["data"]), flatten_to_bytes(
                blocks["data"]
            )
            singleton_counts = (
                pc.list_value_length(blocks["alone"]).fill_null(0).to_numpy()
            )
            singleton_starts = (
                np.repeat(offsets[:-1], singleton_counts)
                + blocks["alone"].flatten().to_numpy()
            )
            starts = offsets[segments["row"]] + segments["at"]
            is_shared = ~np.isin(starts, singleton_starts)
            if is_shared.any():
                locations = _build_locations(
                    blocks, segments["row"][is_shared], segments["at"][is_shared]
                )
                texts = _slice_bytes(
                    data,
                    starts[is_shared],
                    segments["count"][is_shared] + min_bytes - 1,
                )
                yield pa.record_batch(
                    {
                        **locations,
                        "anchor": segments["anchor"][is_shared],
                        "data": texts,
                    }
                )


def _classify_suffixes(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_bucket(batches, min_bytes):
        segments = segments.sort_by([(name, "ascending") for name in _LOCATION_COLUMNS])
        data, offsets = flatten_to_bytes(segments["data"])
        locations = np.column_stack(
            [segments[name].to_numpy() for name in _LOCATION_COLUMNS]
        )
        is_new_location = np.append(True, (locations[1:] != locations[:-1]).any(axis=1))
        suffix_counts = (np.diff(offsets) - min_bytes + 1) * is_new_location
        positions = expand_ranges(offsets[:-1], suffix_counts)

        suffixes = sliding_window_view(data, min_bytes)[positions]
        order = np.argsort(suffixes.view(f"V{min_bytes}").ravel(), kind="stable")
        suffix_array = positions[order]
        suffixes = suffixes[order]
        mismatches = suffixes[1:] != suffixes[:-1]
        lcp = mismatches.argmax(axis=1)
        lcp[(lcp == 0) & ~mismatches[:, 0]] = min_bytes
        lpf, sources = longest_previous_factors(suffix_array, lcp)

        masks = {
            state: np.zeros(len(data), bool) for state in ("later", "source", "open")
        }
        masks["later"][suffix_array[lpf == min_bytes]] = True
        masks["source"][suffix_array[sources[lpf == min_bytes]]] = True
        masks["open"][positions] = np.repeat(
            segments["part"].to_numpy() > 0, suffix_counts
        )
        yield pa.concat_batches(
            [
                _build_runs(
                    segments,
                    mask if state == "later" else mask & ~masks["later"],
                    state,
                    min_bytes,
                )
                for state, mask in masks.items()
            ]
        )


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into small batches of whole buckets. Only parts of a split bucket may span batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        anchor = batch["anchor"].to_numpy()
        part = batch["part"].to_numpy()
        cumulative_counts = np.cumsum(
            pc.binary_length(batch["data"]).to_numpy() - min_bytes + 1, dtype=np.int64
        )
        exceeds_limit = (part[1:] > 0) & (
            np.diff(cumulative_counts // _MAX_SORT_SUFFIXES) > 0
        )
        boundaries = np.flatnonzero(
            (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | exceeds_limit
        )
        split_points = [
            0,
            *(
                boundaries[
                    np.diff(cumulative_counts[boundaries] // _SORT_SUFFIXES, prepend=0)
                    > 0
                ]
                + 1
            ).tolist(),
        ]
        yield from (
            batch[start:end] for start, end in zip(split_points, split_points[1:])
        )
        remainder = batch[split_points[-1] :]
    if remainder is not None and remainder.num_rows:
        yield remainder


def _build_runs(
    segments: pa.RecordBatch, mask: np.ndarray, state: str, min_bytes: int
) -> pa.RecordBatch:
    """Return one row per run of consecutive suffixes in `mask`, covering the first `min_bytes` of each suffix."""
    data, offsets = flatten_to_bytes(segments["data"])
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    row = np.searchsorted(offsets, starts, side="right") - 1
    lengths = ends - starts + min_bytes - 1
    locations = _build_locations(segments, row, starts - offsets[row])
    texts = (
        _slice_bytes(data, starts, lengths)
        if state == "open"
        else pa.nulls(len(row), pa.binary())
    )
    ends = (locations["start"] + lengths).astype(np.int32)
    return pa.record_batch(
        {**locations, "end": ends, "state": pa.repeat(state, len(row)), "data": texts}
    )


def _build_locations(
    batch: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    locations = {name: batch[name].to_numpy()[rows] for name in _LOCATION_COLUMNS}
    return {**locations, "start": (locations["start"] + offsets).astype(np.int32)}


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )
