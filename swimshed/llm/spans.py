"""Column expressions that find, merge and remove spans of text.

A span is a struct with a zero-based `start` and an exclusive `end`. None of these expressions rescans the whole
text for each span, so long texts with many spans stay cheap to process.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it inside each lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix scan of an array (a cumulative sum by default), in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(powers, lambda power: F.pow(2, power).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def matches(text: Column, pattern: str, prefilter: str = "") -> Column:
    """Return the leftmost non-overlapping regex matches: `start`, `end`, `value`, and `before` and `after` context.

    `prefilter` is a cheaper pattern that every match must contain. The context stops at the adjacent match.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(
        F.when(text.rlike(prefilter), F.regexp_extract_all(text, F.lit(pattern), 0)),
        locate_matches,
    )


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span, unless they are `certain`. The result is sorted by start."""

    def drop_nested(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            max_ends,
            lambda max_ends: F.filter(
                sorted_spans,
                lambda s, i: s.certain | (s.end > _previous_max_end(max_ends, i)),
            ),
        )

    return let(
        _sort_spans_by(spans, lambda span: (span.start, -span.end, ~span.certain)),
        drop_nested,
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into maximal runs, sorted by start."""

    def build_runs(sorted_spans: Column, max_ends: Column) -> Column:
        starts = F.filter(
            sorted_spans["start"],
            lambda start, i: start > _previous_max_end(max_ends, i),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(
                F.get(sorted_spans, i + 1).start > end, F.lit(True)
            ),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: build_runs(sorted_spans, max_ends),
        )

    return let(_sort_spans_by(spans, lambda span: (span.start,)), merge_sorted)


def split_around_runs(data: Column, runs: Column, width: int = 1) -> Column:
    """Return the slices of binary `data` outside the merged `runs`, whose offsets are in units of `width` bytes."""

    def extract_gaps(data: Column, runs: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), runs["end"])
        ends = F.concat(runs["start"], F.array((F.length(data) / width).cast("int")))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(
                data, start * width + 1, (end - start) * width
            ),
        )

    return let(data, lambda data: let(runs, lambda runs: extract_gaps(data, runs)))


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each merged span with `placeholder`. Fixed-width UTF-32 lets Spark index code points without scanning."""
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)
    pieces = split_around_runs(F.encode(text, "UTF-32"), merge_spans(spans), width=4)
    decoded_pieces = F.transform(
        pieces, lambda piece: F.decode(F.concat(byte_order_mark, piece), "UTF-32")
    )
    return F.when(
        F.size(spans) > 0, F.array_join(decoded_pieces, placeholder)
    ).otherwise(text)


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted by start and then by position in `kinds`."""
    kind_order = F.array(*map(F.lit, kinds))
    sorted_spans = _sort_spans_by(
        spans, lambda span: (span.start, F.array_position(kind_order, span.kind))
    )
    return F.array_join(
        F.transform(
            sorted_spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _sort_spans_by(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    return F.sort_array(
        F.transform(spans, lambda span: F.struct(*key(span), span.alias("span")))
    )["span"]


def _previous_max_end(max_ends: Column, index: Column) -> Column:
    return F.coalesce(F.get(max_ends, index - 1), F.lit(-1))
