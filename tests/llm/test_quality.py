import numpy as np
import pytest

from swimshed.llm.quality import (
    fit_quality_model,
    fit_isolation_forest,
    classify_quality,
    add_rule_statistics,
)
from swimshed.llm.queries import quality_verdicts, table
from tests.llm.brute_force import build_quality_report
from tests.llm.support import (
    create_documents_df,
    create_df,
    collect_sorted,
    generate_text,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_query_metrics_match_reference_rules(spark, corpus_dir, corpus_texts):
    rows = collect_sorted(quality_verdicts(spark, corpus_dir))
    assert [row[1:7] for row in rows] == [
        build_quality_report(text) for text in corpus_texts
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_rule_statistics_handle_edge_cases_and_threshold_boundaries(spark):
    unique_words = [str(i) for i in range(100)]
    at_threshold = " ".join(unique_words[:85] + unique_words[:15])
    texts = [
        None,
        "",
        " \n \n",
        "a\r\na\na\n\n\n",
        "😀 é\x1c<#>\v|",
        "a " * 9,
        "a " * 200_000,
        at_threshold,
    ]
    texts += [
        at_threshold.replace(" 50", ""),
        " ".join(unique_words[:19]),
        " ".join(unique_words[:20]),
    ]
    rows = collect_sorted(add_rule_statistics(create_documents_df(spark, texts)))
    assert [tuple(row[column] for column in METRIC_COLUMNS) for row in rows] == [
        build_quality_report(text) for text in texts
    ]
    assert [row.base_failed for row in rows[-4:]] == [False, True, True, False]


def test_predictions_match_held_out_labels(spark, data_dir):
    statistics_df = add_rule_statistics(table(spark, data_dir, "documents"))
    labels_df = table(spark, data_dir, "labels")
    model = fit_quality_model(statistics_df, labels_df.filter("doc_id % 2 = 0"))
    predictions_df = (
        classify_quality(statistics_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    keep_rate_by_label = dict(
        predictions_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.95 and keep_rate_by_label[0] < 0.1


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 1), (1, None), (None, 0)]], ids=["none", "no junk"]
)
def test_filters_only_by_fixed_rules_without_negative_labels(spark, labels):
    statistics_df = add_rule_statistics(
        create_documents_df(
            spark, [generate_text(0, 50), generate_text(1, 50).upper(), "short"]
        )
    )
    model = fit_quality_model(
        statistics_df, create_df(spark, labels, doc_id="bigint", quality="int")
    )
    assert [
        row.kept for row in collect_sorted(classify_quality(statistics_df, model))
    ] == [True, True, False]


def test_isolation_forest_scores_outliers_high_and_identical_points_neutral():
    samples = np.random.default_rng(0).normal(size=(1000, 2))
    inlier_score, borderline_score, outlier_score = fit_isolation_forest(
        samples, 100, 256
    ).scores(np.array([[0, 0], [2, 0], [9, 9]]))
    assert inlier_score < 0.45 < borderline_score < 0.65 < outlier_score
    assert fit_isolation_forest(np.ones((50, 2)), 10, 256).scores(
        np.ones((1, 2))
    ) == pytest.approx(0.5)
