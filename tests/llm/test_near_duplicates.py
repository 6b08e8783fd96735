import random

import pytest

from swimshed.llm.near_duplicates import (
    Similarity,
    choose_banding,
    drop_near_duplicates,
    link_near_duplicates,
)
from swimshed.llm.queries import near_duplicate_classes
from swimshed.llm.statements import NEAR_DUPLICATE_CLASSES
from tests.llm.brute_force import find_near_duplicates
from tests.llm.support import (
    create_documents_df,
    create_df,
    generate_text,
    generate_words,
)
from tests.support import assert_same_table, collect_tuples


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    assert_same_table(
        near_duplicate_classes(spark, corpus_dir).toArrow(),
        corpus_sql(NEAR_DUPLICATE_CLASSES),
    )


def test_banding_meets_target_recall_with_longest_feasible_bands():
    assert choose_banding(0.8, 0.9999, 288) == (40, 7)
    assert choose_banding(0.5, 0.75, 2) == (2, 1)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.5, 0.99, 3)


def test_large_cluster_split_across_blocks_counts_each_link_once(spark):
    rng = random.Random(5)
    original_words = generate_words(0, 100)

    def make_edited_text():
        words = list(original_words)
        for i in rng.sample(range(100), rng.randint(0, 2)):
            words[i] = str(rng.random())
        return " ".join(words)

    unique_words = [f"n{i}" for i in range(400)]
    at_threshold = " ".join(unique_words[:44])
    below_threshold = " ".join(unique_words[11:54])
    overlapping_texts = [
        " ".join(unique_words[start : start + 100]) for start in range(100, 300, 8)
    ]
    texts = [
        None,
        "",
        " ",
        "Two words",
        "two  WORDS",
        " ".join(unique_words[:54]),
        at_threshold,
        below_threshold,
        *overlapping_texts,
    ]
    texts += [make_edited_text() for _ in range(150)] + [
        generate_text(1, 40_000),
        generate_text(1, 39_000),
    ]
    linked_df = link_near_duplicates(
        create_documents_df(spark, texts), Similarity(block_shingles=10_000)
    )
    expected = find_near_duplicates(texts)
    assert collect_tuples(linked_df, "doc_id", "class_id", "n_links") == expected
    assert expected[:8] == [
        (0, 0, 0),
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 1),
        (4, 3, 1),
        (5, 5, 1),
        (6, 5, 1),
        (7, 7, 0),
    ]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (7, "same"),
        (3, "same"),
        (3, "same"),
        (None, "same"),
        (3, "other"),
        (None, "alone"),
        (8, None),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows).selectExpr("*", "'mine' AS key")
    )
    expected = [(None, "alone"), (3, "other"), (3, "same"), (8, None), (9, None)]
    assert collect_tuples(deduplicated_df) == [(*row, "mine") for row in expected]
