import random

import pyarrow.parquet as pq
import pytest

from swimshed.llm.contamination import find_contamination, join_within_hamming_radius
from swimshed.llm.queries import benchmark_leaks
from tests.llm.brute_force import max_window_similarities
from tests.llm.support import (
    create_documents_df,
    create_df,
    collect_sorted,
    generate_text,
    generate_words,
)
from tests.support import collect_tuples


def create_benchmark_df(spark, rows):
    return create_df(spark, rows, item_id="bigint", text="string")


def test_query_matches_brute_force_window_search(spark, corpus_dir, corpus_texts):
    items = (
        pq.read_table(f"{corpus_dir}/benchmark.parquet")
        .sort_by("item_id")["text"]
        .to_pylist()
    )
    expected = sorted(
        pair
        for pair, similarity in max_window_similarities(corpus_texts, items, 5).items()
        if similarity >= 0.8
    )
    rows = collect_sorted(benchmark_leaks(spark, corpus_dir))
    assert len(rows) == len(corpus_texts) and expected
    assert [
        (row.doc_id, int(item))
        for row in rows
        if row.contaminated
        for item in row["items"].split(",")
    ] == expected


def test_computes_exact_weighted_similarity_for_edited_items(spark):
    rng = random.Random(6)
    items = [
        f"answer the next question briefly now {generate_text(seed, 15 + 9 * seed)}"
        for seed in range(6)
    ]
    items += ["ha " * 12 + generate_text(6, 20), "too short", "", None]

    def make_contaminated_text(seed):
        passage = rng.choice(items[:7]).split()
        for _ in range(rng.randint(0, 2)):
            passage[rng.randrange(len(passage))] = rng.choice(["", "other", "two more"])
        return " ".join(
            generate_words(seed, rng.choice([0, 3, 240, 500]), "bb")
            + passage
            + generate_words(seed, rng.choice([0, 70]))
        )

    texts = [
        None,
        "",
        "too short",
        items[5].rpartition(" ")[0],
        *map(make_contaminated_text, range(100, 200)),
    ]
    rows = collect_sorted(
        find_contamination(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, list(enumerate(items))),
            radius=23,
        )
    )
    actual = {
        (row.doc_id, match.item_id): match.similarity
        for row in rows
        for match in row.matches
    }
    expected = {
        pair: similarity
        for pair, similarity in max_window_similarities(texts, items, 5).items()
        if similarity >= 0.8
    }
    assert (
        actual == pytest.approx(expected)
        and 0.8 <= min(actual.values()) < 0.85
        and (3, 5) in actual
    )


def test_matches_item_case_insensitively_at_end_of_long_text(spark):
    item = generate_text(1, 30)
    text = f"{generate_text(2, 100_000, 'bb')} {item.upper().replace(' ', '!! ')}"
    benchmark_df = create_benchmark_df(spark, [(4, item), (4, item), (None, item)])
    (row,) = find_contamination(
        create_documents_df(spark, [text]), benchmark_df
    ).collect()
    assert list(map(tuple, row.matches)) == [
        (None, 100_000, 30, 1),
        (4, 100_000, 30, 1),
    ]


def test_matches_long_item_despite_edits(spark):
    item_words = generate_words(3, 3000)
    text = " ".join(
        generate_words(4, 900, "bb")
        + ["other" if i % 200 == 99 else word for i, word in enumerate(item_words)]
    )
    (row,) = find_contamination(
        create_documents_df(spark, [text]),
        create_benchmark_df(spark, [(1, " ".join(item_words))]),
    ).collect()
    assert list(map(tuple, row.matches)) == [
        (1, 900, 3000, pytest.approx((2996 - 75) / (2996 + 75)))
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    assert (
        not find_contamination(
            create_documents_df(spark, [generate_text(1, 30)]),
            create_benchmark_df(spark, []),
        )
        .first()
        .contaminated
    )


@pytest.mark.parametrize("radius, blocks", [(3, 4), (17, 6)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius, blocks):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + delta))
        for delta in (-1, 0, 1) * 10
    ]
    windows = [item ^ mask for item in items for mask in flip_masks]

    def create_fingerprints_df(id_column, fingerprints):
        rows = [
            (i, 1, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)
        ]
        return create_df(
            spark, rows, **{id_column: "int"}, size="int", fingerprint="bigint"
        )

    pairs_df = join_within_hamming_radius(
        create_fingerprints_df("window", windows),
        create_fingerprints_df("item", items),
        radius,
        blocks,
    )
    expected = [
        (i, j)
        for i, x in enumerate(windows)
        for j, y in enumerate(items)
        if (x ^ y).bit_count() <= radius
    ]
    assert collect_tuples(pairs_df.select("window", "item")) == expected
