"""Tests for PII detection. All addresses and numbers in this module are fake."""

import random

import numpy as np
import pytest

from swimshed.llm import boosting
from swimshed.llm.personal_data import KINDS, find_personal_data, fit_span_model
from swimshed.llm.queries import personal_data_spans
from swimshed.llm.starter_examples import generate_personal_data_examples
from tests.llm.brute_force import PII_PATTERNS, find_validated_spans, build_span_report
from tests.llm.support import create_documents_df, create_df, collect_sorted


def certain(row):
    spans = sorted(
        (span for span in row.spans if span.certain),
        key=lambda span: (span.start, KINDS.index(span.kind)),
    )
    return [f"{span.kind}:{span.start}:{span.end}" for span in spans]


def test_query_reports_high_confidence_spans_and_preserves_clean_texts(
    spark, corpus_dir, corpus_texts
):
    rows = collect_sorted(personal_data_spans(spark, corpus_dir))
    assert [row[1:6] for row in rows] == [
        build_span_report(text, PII_PATTERNS) for text in corpus_texts
    ]
    assert [row.spans for row in rows] == [
        ",".join(find_validated_spans(text, PII_PATTERNS)) for text in corpus_texts
    ]


def test_high_confidence_spans_match_reference_patterns_on_adversarial_input(
    spark, span_model
):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "😀",
        "\n",
        "1.2.3.4",
        "256",
        "0",
        "4111111111111111",
        "555 01",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "0001.02.3.255",
        "4111 1111-1111 1111",
        "+12345678901234567",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    rows = collect_sorted(
        find_personal_data(create_documents_df(spark, texts), span_model)
    )
    assert [certain(row) for row in rows] == [
        find_validated_spans(text, PII_PATTERNS) for text in texts
    ]


def test_handles_long_runs_and_many_spans_without_truncation(spark, span_model):
    texts = [
        "7" * 300_000,
        "x" * 300_000 + " a@b.c",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    rows = collect_sorted(
        find_personal_data(create_documents_df(spark, texts), span_model, "?")
    )
    assert [row.redacted for row in rows] == [
        texts[0],
        "x" * 300_000 + " ?",
        "?",
        "é ? " * 20_000,
    ]


def test_classifies_ambiguous_spans_by_context(spark, span_model):
    cases = {
        "so call me on 2025550143 today": "so call me on ? today",
        "see invoice 2025550143 today": "see invoice 2025550143 today",
        "was born on 1984-03-12.": "was born on ?.",
        "was published 1984-03-12.": "was published 1984-03-12.",
        "mail kim [at] example [dot] org or look at example.org": "mail ? or look at example.org",
        "at 12:30:25 from 2001:db8::7f3a": "at 12:30:25 from ?",
        "😀 +1 (202) 555-0143\ufeff and 1.2.3.4@x.yz!": "😀 ?\ufeff and ?!",
    }
    rows = collect_sorted(
        find_personal_data(create_documents_df(spark, cases), span_model, "?")
    )
    assert [row.redacted for row in rows] == list(cases.values())
    assert [span.kind for span in rows[-1].spans] == ["phone", "email", "ip"]


def test_classifies_held_out_examples_accurately(spark, span_model):
    held_out_df = (
        generate_personal_data_examples(spark, 5000)
        .offset(4000)
        .withColumnRenamed("spans", "truth")
    )
    rows = find_personal_data(held_out_df, span_model).collect()
    is_correct = [
        bool(row.spans) == bool(row.truth) for row in rows if not certain(row)
    ]
    assert len(is_correct) > 900 and np.mean(is_correct) > 0.97


def test_finds_only_high_confidence_spans_without_training_examples(spark):
    model = fit_span_model(generate_personal_data_examples(spark, 0))
    (row,) = find_personal_data(
        create_documents_df(spark, ["SSN 123-45-6789, a@b.c"]), model, "?"
    ).collect()
    assert row.redacted == "SSN 123-45-6789, ?"


def test_boosted_trees_learn_feature_interaction_and_match_sql_margins(spark):
    features = np.random.default_rng(0).random((400, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)
    trees = boosting.fit_trees(features[:300], labels[:300], count=20, depth=3)
    margins = boosting.predict_margins(trees, features)
    assert np.mean((margins[300:] > 0) == labels[300:]) > 0.9
    features_df = create_df(
        spark, [(point,) for point in features.tolist()], point="array<double>"
    )
    assert [
        row[0]
        for row in features_df.selectExpr(boosting.margin_sql(trees, "point")).collect()
    ] == pytest.approx(margins)
