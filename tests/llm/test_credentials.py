"""Tests for secret detection. All credentials in this module are fake."""

import random
import re

from swimshed.llm.credentials import KINDS, find_secrets
from swimshed.llm.queries import secret_spans
from tests.llm.brute_force import (
    SECRET_PATTERNS,
    find_validated_spans,
    build_span_report,
)
from tests.llm.support import create_documents_df, collect_sorted

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0" * 2
FAKE_SECRET_KEY = "MadeUp0Key/" * 4


def test_query_reports_high_confidence_spans_and_preserves_clean_texts(
    spark, corpus_dir, corpus_texts
):
    rows = collect_sorted(secret_spans(spark, corpus_dir))
    assert [row[1:5] for row in rows] == [
        build_span_report(text, SECRET_PATTERNS) for text in corpus_texts
    ]
    assert [row.spans for row in rows] == [
        ",".join(find_validated_spans(text, SECRET_PATTERNS)) for text in corpus_texts
    ]


def test_high_confidence_spans_match_reference_patterns_on_adversarial_input(spark):
    rng = random.Random(2)
    fragments = ["token", "API_key", "paſswd", "=", ":", " ", '"', "'", "😀", "\n\n"]
    fragments += ["AKIA", "0123456789ABC", "deadbeef" * 2]
    texts = [
        None,
        "",
        'token=token = "abcdefgh"',
        "secret=1234567",
        "f" * 300_000,
        "é token=12345678 " * 10_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    for text, row in zip(
        texts,
        collect_sorted(find_secrets(create_documents_df(spark, texts))),
        strict=True,
    ):
        spans = sorted(row.spans, key=lambda span: (span.start, KINDS.index(span.kind)))
        actual = [
            f"{span.kind}:{span.start}:{span.end}" for span in spans if span.certain
        ]
        assert actual == find_validated_spans(text, SECRET_PATTERNS)


def test_low_confidence_matches_require_counterpart_in_same_scope(spark):
    cases = {
        "pwd=fake1": "pwd=fake1",
        "user=kim host=db.example.org": "user=kim host=db.example.org",
        "user=kim\npwd=fake1": "?\n?",
        "user=kim\n \npwd=fake1": "user=kim\n \npwd=fake1",
        "[one]\nuser=kim\n[two]\npwd=fake1\nhost=db.example.org": "[one]\nuser=kim\n[two]\n?\n?",
        f"only {FAKE_SECRET_KEY}": f"only {FAKE_SECRET_KEY}",
        f"{FAKE_ACCESS_KEY_ID} with {FAKE_SECRET_KEY} here": "? with ? here",
        "see postgres://kim:fake1@db.example.org/x now": "see ? now",
        "see postgres://db.example.org/x now": "see postgres://db.example.org/x now",
    }
    rows = collect_sorted(
        find_secrets(create_documents_df(spark, cases), placeholder="?")
    )
    assert [row.redacted for row in rows] == list(cases.values())


def test_interval_join_matches_pairwise_comparison(spark):
    rng, max_distance = random.Random(3), 12
    fragments = [
        "user=kim",
        "pwd=fake1",
        "pwd=" + "long" * 12,
        ".",
        "..",
        "....",
        "." * 10,
        "." * 11,
    ]
    texts = [" ".join(rng.choices(fragments, k=30)) for _ in range(200)]
    for text, row in zip(
        texts,
        collect_sorted(find_secrets(create_documents_df(spark, texts), max_distance)),
        strict=True,
    ):
        matches = list(re.finditer(r"(user|pwd)=\w+", text))
        nearby_pairs = [
            (a, b)
            for a in matches
            for b in matches
            if a.start() <= b.end() + max_distance
            and b.start() <= a.end() + max_distance
        ]
        assert [(span.start, span.end) for span in row.spans] == sorted(
            {a.span() for a, b in nearby_pairs if a[1] != b[1]}
        )
