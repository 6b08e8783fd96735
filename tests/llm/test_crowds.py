import random

import pytest

from swimshed.llm import near_duplicates
from swimshed.llm.near_duplicates import drop_near_duplicates, link_near_duplicates
from swimshed.llm.shingle_sets import Similarity
from tests.llm import brute_force
from tests.llm.support import create_documents_df, generate_text, generate_words
from tests.support import collect_tuples

SMALL_BLOCK_SIMILARITY = Similarity(block_shingles=10_000)


@pytest.fixture
def visits(monkeypatch):
    """Record the number of texts each join submits for pairwise comparison."""
    counts = []
    original_compare = near_duplicates._compared

    def count_and_compare(candidates_df, *args):
        counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_compared", count_and_compare)
    return counts


def make_near_duplicate(original_words, num_edits, seed):
    """Generate a near duplicate by replacing `num_edits` words with random numbers."""
    rng = random.Random(seed)
    words = list(original_words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = str(rng.random())
    return " ".join(words)


def test_skips_pairwise_comparison_for_close_duplicates_and_shared_passages(
    spark, visits
):
    duplicates = [
        make_near_duplicate(generate_words(0, 400), 1 + seed % 2, seed)
        for seed in range(200)
    ]
    shared_passage_texts = [
        f"{generate_text(1, 300)} {' '.join(f'own{seed}x{i}' for i in range(80))}"
        for seed in range(1500)
    ]
    linked_df = link_near_duplicates(
        create_documents_df(spark, duplicates + duplicates[:5] + shared_passage_texts),
        Similarity(block_shingles=2500),
    )
    expected = [(doc_id, 0, 204) for doc_id in range(205)] + [
        (doc_id, doc_id, 0) for doc_id in range(205, 1705)
    ]
    assert collect_tuples(linked_df, "doc_id", "class_id", "n_links") == expected
    assert visits[0] < 100


def test_links_and_clusters_match_brute_force_on_mixed_skewed_data(spark):
    passage = generate_text(2, 84)
    texts = [
        make_near_duplicate(generate_words(0, 150), seed % 6, seed)
        for seed in range(180)
    ]
    texts += [
        make_near_duplicate(
            generate_words(1, 300), seed % 4 + 6 * (seed % 15 == 0), seed
        )
        for seed in range(90)
    ]
    # Appending 20 unique words puts a text's similarity to the original passage exactly at the threshold.
    texts += [
        f"{passage} {' '.join(f'own{seed}x{i}' for i in range(18 + seed % 5))}"
        for seed in range(200)
    ]
    texts += [passage, f"{texts[-1]} more", *texts[::40]]
    docs_df = create_documents_df(spark, texts)
    expected = brute_force.find_near_duplicates(texts)
    assert (
        collect_tuples(
            link_near_duplicates(docs_df, SMALL_BLOCK_SIMILARITY),
            "doc_id",
            "class_id",
            "n_links",
        )
        == expected
    )
    representative_ids = sorted({(class_id,) for _, class_id, _ in expected})
    assert (
        collect_tuples(drop_near_duplicates(docs_df, SMALL_BLOCK_SIMILARITY), "doc_id")
        == representative_ids
    )


def test_deduplication_skips_pairwise_comparison_for_transitively_connected_duplicates(
    spark, visits
):
    texts = [
        make_near_duplicate(generate_words(0, 150), 1 + (seed % 3 == 0), seed)
        for seed in range(200)
    ]
    assert (
        min(n_links for _, _, n_links in brute_force.find_near_duplicates(texts)) < 199
    )
    assert collect_tuples(
        drop_near_duplicates(create_documents_df(spark, texts), SMALL_BLOCK_SIMILARITY),
        "doc_id",
    ) == [(0,)]
    assert visits == [0]
