import random

import pytest

from swimshed.llm.licenses import Notice, find_licenses
from swimshed.llm.queries import license_notices
from tests.llm.brute_force import min_substring_edit_distance, build_license_report
from tests.llm.support import create_documents_df, collect_sorted


def test_query_reports_all_exact_license_name_matches(spark, corpus_texts, tmp_path):
    texts = [
        None,
        "",
        "MIT_license mit\nLICENSE",
        "émit license, mit licenses",
        "apache license",
        *corpus_texts,
    ]
    texts += [
        "GNU Lesser General Public License, or Apache License",
        "x " * 200_000 + "mit license " * 3000,
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted(license_notices(spark, str(tmp_path)))
    assert [row[1:6] for row in rows] == [build_license_report(text) for text in texts]
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert (rows[0].labels, rows[0].score, rows[-2].labels, rows[-2].score) == (
        "",
        0,
        "apache,gpl,lgpl",
        1,
    )


def test_finds_misspelled_notices_and_their_spans(spark):
    # Synthetic license notices with deliberate typos.
    text = "😀 (c) ALL RIHTS  reserved; see the Mozila Public Licence! But not under the ISC License."
    (row,) = find_licenses(create_documents_df(spark, [text])).collect()
    assert [
        (notice.label, text[notice.start : notice.end], notice.edits)
        for notice in row.notices
    ] == [
        ("proprietary", "ALL RIHTS  reserved", 1),
        ("mpl", "Mozila Public Licence", 2),
    ]


def test_seed_filter_has_no_false_negatives_within_max_edit_distance(spark):
    rng = random.Random(4)
    phrase = "permission is hereby granted"

    def make_text_with_typos():
        chars = list(phrase)
        for i in rng.sample(range(len(phrase)), rng.randint(0, 5)):
            chars[i] = rng.choice(["", "x", "é", chars[i] + "y"])
        return " ".join(f"so {''.join(chars)} to all".split())

    texts = [make_text_with_typos() for _ in range(300)]
    rows = collect_sorted(
        find_licenses(create_documents_df(spark, texts), [Notice("own", phrase, 3)])
    )
    distances = [
        min_substring_edit_distance(f" {phrase} ", f" {text} ") for text in texts
    ]
    assert [[notice.edits for notice in row.notices] for row in rows] == [
        [distance] * (distance <= 3) for distance in distances
    ]


def test_rejects_notice_too_short_to_split_into_seeds(spark):
    with pytest.raises(ValueError, match="too short"):
        find_licenses(create_documents_df(spark, []), [Notice("own", "ab", 2)])
