import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from swimshed.llm.queries import repeated_passages
from swimshed.llm.repeats import longest_previous_factors, remove_repeats
from swimshed.llm.statements import REPEATED_PASSAGES
from tests.llm.brute_force import compute_repeated_byte_masks, mask_to_spans
from tests.llm.support import (
    create_documents_df,
    create_df,
    collect_sorted,
    generate_text,
)
from tests.support import assert_same_table, collect_tuples


def assert_equals_brute_force(spark, texts, min_bytes=200, keep_first=True, **options):
    rows = collect_sorted(
        remove_repeats(
            create_documents_df(spark, texts), min_bytes, keep_first, **options
        )
    )
    for text, row, (repeated_mask, later_mask) in zip(
        texts, rows, compute_repeated_byte_masks(texts, min_bytes), strict=True
    ):
        assert (list(map(tuple, row.repeated)), list(map(tuple, row.later))) == (
            mask_to_spans(repeated_mask),
            mask_to_spans(later_mask),
        )
        removal_mask = later_mask if keep_first else repeated_mask
        assert row.kept == bytes(
            byte
            for byte, is_removed in zip((text or "").encode(), removal_mask)
            if not is_removed
        )


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    assert_same_table(
        repeated_passages(spark, corpus_dir).toArrow(), corpus_sql(REPEATED_PASSAGES)
    )


@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])

    def common_prefix_length(a, b):
        return len(commonprefix([text[a:], text[b:]]))

    factors, sources = longest_previous_factors(
        np.array(suffix_array),
        np.array(list(map(common_prefix_length, suffix_array, suffix_array[1:])), int),
    )
    for start, factor, source in zip(suffix_array, factors, sources):
        assert factor == max(
            (
                common_prefix_length(start, earlier_start)
                for earlier_start in range(start)
            ),
            default=0,
        )
        assert (
            not factor
            or suffix_array[source] < start
            and common_prefix_length(start, suffix_array[source]) == factor
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_length_boundaries_overlaps_and_long_texts(spark, keep_first):
    at_threshold = generate_text(1, 60)[:200]
    below_threshold = generate_text(2, 60)[:199]
    split_text = generate_text(3, 80)[:300]
    long_text = generate_text(4, 30_000)
    texts = [
        None,
        "",
        at_threshold,
        f"<{at_threshold}>",
        f"({below_threshold})",
        f"[{below_threshold}]",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "abc" * 900,
        "\0" * 300,
        f"é{below_threshold}é",
        f"ĩ{below_threshold}è",
    ]
    texts += [
        long_text,
        f"!{long_text[65_400:65_800]}!{long_text[-200:]}",
        f"{generate_text(5, 50)}|{generate_text(5, 50)}",
    ]
    assert_equals_brute_force(spark, texts, keep_first=keep_first)


@pytest.mark.parametrize("min_bytes, bucket_rows", [(2, 40), (13, 12), (30, 1000)])
def test_splitting_skewed_buckets_preserves_results(spark, min_bytes, bucket_rows):
    rng = random.Random(min_bytes)
    fragments = ["a", "b", "é", "the very same passage, again and again"]
    texts = [
        "".join(rng.choices(fragments, (9, 9, 3, 1), k=rng.randint(0, 40)))
        for _ in range(90)
    ]
    assert_equals_brute_force(
        spark, texts + texts[:1] * 45, min_bytes, bucket_rows=bucket_rows
    )


def test_treats_duplicate_rows_as_one_document_and_orders_null_ids_last(spark):
    rows = [
        (1, "first text"),
        (1, "first text"),
        (1, "other words"),
        (None, "the same!"),
        (2, "the same!"),
    ]
    actual = collect_tuples(
        remove_repeats(create_df(spark, rows), 8), "doc_id", "string(kept)"
    )
    assert actual == [
        (None, ""),
        (1, "first text"),
        (1, "first text"),
        (1, "other words"),
        (2, "the same!"),
    ]


def test_rejects_min_bytes_below_two(spark):
    with pytest.raises(ValueError, match="at least two bytes"):
        remove_repeats(create_documents_df(spark, []), min_bytes=1)
