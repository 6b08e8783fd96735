"""Contract tests for all document operators: null IDs, duplicate rows, column name collisions and empty input."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from swimshed.llm.contamination import find_contamination
from swimshed.llm.credentials import find_secrets
from swimshed.llm.language import fit_language_model, identify_language
from swimshed.llm.licenses import find_licenses
from swimshed.llm.near_duplicates import link_near_duplicates
from swimshed.llm.personal_data import find_personal_data
from swimshed.llm.quality import (
    fit_quality_model,
    classify_quality,
    add_rule_statistics,
)
from swimshed.llm.repeats import remove_repeats
from swimshed.llm.tokens import encode_documents
from swimshed.llm.urls import classify_urls
from swimshed.workspace import run_concurrently
from tests.llm.support import create_df, generate_text

# The email address and token are fake.
TEXT = f"{generate_text(1, 60)} a@b.c token=madeup12 MIT License"
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (1, generate_text(2, 60)),
    (None, TEXT),
    (None, None),
    (2, None),
    (3, ""),
]
INTERNAL_COLUMN_NAMES = (
    "key",
    "KEY_",
    "candidates",
    "found",
    "start",
    "end",
    "size",
    "data",
    "hash",
    "node",
    "value",
    "a.b",
)


@pytest.fixture(scope="module")
def operators(spark, span_model, tokenizer):
    """Map each operator name to its callable and one of the columns it adds."""
    language_model = fit_language_model(
        create_df(spark, [("aa", TEXT)], lang="string", text="string")
    )
    benchmark_df = create_df(
        spark, [(1, generate_text(1, 20))], item_id="bigint", text="string"
    )

    def fit_and_classify_quality(docs_df):
        statistics_df = add_rule_statistics(docs_df)
        labels_df = create_df(spark, [(1, 0), (1, 1)], doc_id="bigint", quality="int")
        return classify_quality(
            statistics_df, fit_quality_model(statistics_df, labels_df)
        )

    return {
        "personal data": (partial(find_personal_data, model=span_model), "spans"),
        "licences": (find_licenses, "notices"),
        "quality": (fit_and_classify_quality, "n_words"),
        "repeats": (remove_repeats, "repeated"),
        "near duplicates": (link_near_duplicates, "n_links"),
        "language": (partial(identify_language, model=language_model), "score"),
        "contamination": (
            partial(find_contamination, benchmark=benchmark_df),
            "matches",
        ),
        "tokens": (partial(encode_documents, tokenizer=tokenizer), "ids"),
        "secrets": (find_secrets, "spans"),
    }


NATIVE_OPERATORS = ["personal data", "contamination", "secrets"]


@pytest.mark.parametrize(
    "name",
    [
        *NATIVE_OPERATORS,
        "licences",
        "quality",
        "repeats",
        "near duplicates",
        "language",
        "tokens",
    ],
)
def test_operator_preserves_rows_and_passthrough_columns(spark, operators, name):
    operator, output_column = operators[name]
    docs_df = create_df(spark, ROWS).select(
        "*",
        *(
            F.lit("mine").alias(column)
            for column in (*INTERNAL_COLUMN_NAMES, output_column)
        ),
    )
    rows, empty_result = run_concurrently(
        spark,
        lambda: operator(docs_df).collect(),
        lambda: operator(create_df(spark, [])).collect(),
    )
    assert empty_result == [] and Counter(
        (row.doc_id, row.text) for row in rows
    ) == Counter(ROWS)
    for row in rows:
        assert (
            all(row[column] == "mine" for column in INTERNAL_COLUMN_NAMES)
            and row[output_column] != "mine"
        )
        assert bool(row[output_column]) == bool(row.text) or row.text == ROWS[2][1]


def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, operators, url_model, monkeypatch
):
    docs_df, writer_cls, captured_dfs = (
        create_df(spark, ROWS),
        type(spark.range(1).write),
        [],
    )
    original_parquet = writer_cls.parquet
    monkeypatch.setattr(
        writer_cls,
        "parquet",
        lambda self, path: (
            captured_dfs.append(self._df),
            original_parquet(self, path),
        ),
    )
    captured_dfs += [
        classify_urls(docs_df.toDF("page_id", "url"), url_model),
        *(operators[name][0](docs_df) for name in NATIVE_OPERATORS),
    ]
    for plan in (
        df._jdf.queryExecution().sparkPlan().toString() for df in captured_dfs
    ):
        assert not any(
            keyword in plan
            for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        )
