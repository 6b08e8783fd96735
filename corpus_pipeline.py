"""Filter a corpus by language, deduplicate, decontaminate, redact secrets and tokenize it.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the last
preserve the input columns, regardless of their names. Texts are never truncated, nulls in columns other
than `text` do not cause rows to be dropped, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimshed.llm.contamination import find_contamination
from swimshed.llm.credentials import find_secrets
from swimshed.llm.frames import stored
from swimshed.llm.language import fit_language_model, identify_language
from swimshed.llm.near_duplicates import drop_near_duplicates
from swimshed.llm.queries import table
from swimshed.llm.tokens import encode_documents, load_tokenizer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language classifier on documents labelled with `lang`, and drop texts in unknown languages.

    Also drops texts that are null, empty or contain no letters. Duplicate rows get the same result.
    """
    return _unpack_columns(
        identify_language(_pack_columns(docs), fit_language_model(docs)).filter(
            "NOT rejected"
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group (nulls last).

    Identical rows are kept once. Null and empty texts are not treated as duplicates and are retained.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are retained."""
    return _unpack_columns(
        find_contamination(
            _pack_columns(docs), table(spark, data_dir, "benchmark")
        ).filter("NOT contaminated")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, and recompute `n_chars` where the text has changed.

    No rows are dropped, and null or empty texts are unchanged.
    """
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("others.n_chars")
    )
    updated_columns = {
        "text": F.col("redacted"),
        "others": F.col("others").withField("n_chars", n_chars),
    }
    return _unpack_columns(
        find_secrets(_pack_columns(docs)).withColumns(updated_columns)
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its token `ids`, a token count and a flag for whether decoding round-trips.

    No rows are dropped, and null or empty texts produce no ids.
    """
    return encode_documents(docs, load_tokenizer()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(description="Clean a corpus and encode it as token ids.")
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.data
    ).write.parquet(args.output)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, packing the rest into a struct so operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("others")
    )


def _unpack_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("others").withField("text", F.col("text")).alias("document")
    ).select("document.*")


if __name__ == "__main__":
    main()
