import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from swimshed.llm.frames import stored
from swimshed.llm.queries import table
from swimshed.llm.tokens import decode_documents
from tests.llm.support import generate_text
from tests.support import create_arrow_table, collect_tuples

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_TEXT = generate_text(500, 25)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 60, lang), lang)
    for doc_id, lang in enumerate(["aa", "bb"] * 100)
]
# The token is fake.
TEXT_WITH_SECRET = f"{generate_text(501, 60)} token=madeup12 ka"
EDGE_CASE_ROWS = [
    (300, None, "aa"),
    (301, "", None),
    (302, generate_text(502, 60, "cc"), None),
    (303, CLEAN_ROWS[0][1], "aa"),
    (304, CLEAN_ROWS[1][1] + " berg", "bb"),
    (305, f"{generate_text(503, 40)} {BENCHMARK_TEXT}", "aa"),
    (306, TEXT_WITH_SECRET, None),
    (None, generate_text(504, 50_000), None),
    CLEAN_ROWS[2],
]


def write_input_dir(input_dir, rows):
    doc_rows = [(*row, None, row[1] and len(row[1]) or None) for row in rows]
    pq.write_table(
        create_arrow_table(COLUMNS, doc_rows), input_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(
            {"item_id": "bigint", "text": "string"}, [(0, BENCHMARK_TEXT)]
        ),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_each_stage_affects_only_expected_rows_and_preserves_schema(
    spark, tmp_path, tokenizer
):
    input_dir = write_input_dir(tmp_path, CLEAN_ROWS + EDGE_CASE_ROWS)
    colliding_columns = dict.fromkeys(
        ("rejected", "key", "contaminated", "spans", "redacted", "others"),
        F.lit("mine"),
    )
    input_df = docs_df = table(spark, input_dir, "documents").withColumns(
        colliding_columns
    )
    remaining_ids = {row[0] for row in CLEAN_ROWS + EDGE_CASE_ROWS}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ({300, 301, 302}, {303, 304}, {305}, set())
    ):
        docs_df = stored(stage(spark, docs_df, input_dir), name)
        remaining_ids -= dropped_ids
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )
    redacted_text = TEXT_WITH_SECRET.replace("token=madeup12", "[REDACTED]")
    assert collect_tuples(docs_df.exceptAll(input_df), "doc_id", "text", "n_chars") == [
        (306, redacted_text, len(redacted_text))
    ]
    assert docs_df.count() == len(remaining_ids)
    decoded_df = decode_documents(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir), tokenizer
    )
    assert collect_tuples(decoded_df, "doc_id", "text") == collect_tuples(
        docs_df, "doc_id", "text"
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_input_dir(tmp_path, []))
    assert tokens_df.collect() == [] and tokens_df.columns[-3:] == [
        "ids",
        "n_tokens",
        "round_trip",
    ]
