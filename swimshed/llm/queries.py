"""Queries that apply each text operator to the tables in a data directory and return a compact per-row report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swimshed.filesystem import escape_glob
from swimshed.llm import credentials, personal_data, starter_examples
from swimshed.llm.contamination import find_contamination
from swimshed.llm.frames import stored
from swimshed.llm.language import fit_language_model, identify_language
from swimshed.llm.licenses import find_licenses
from swimshed.llm.near_duplicates import link_near_duplicates
from swimshed.llm.quality import (
    fit_quality_model,
    classify_quality,
    add_rule_statistics,
)
from swimshed.llm.repeats import remove_repeats
from swimshed.llm.spans import listed, total
from swimshed.llm.tokens import encode_documents, load_tokenizer
from swimshed.llm.urls import Rule, fit_url_model, classify_urls

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the certain spans, and a list of all."""
    model = personal_data.fit_span_model(
        starter_examples.generate_personal_data_examples(spark)
    )
    detections = personal_data.find_personal_data(
        table(spark, data_dir, "documents"), model
    )
    return detections.select(
        "doc_id",
        *_span_report_columns(personal_data.KINDS, ("email", "ip", "card", "phone")),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licences per document. The `base` columns cover literal notices; `score` is the highest similarity."""
    literal_notices = "filter(notices, notice -> notice.literal)"
    return find_licenses(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        f"bigint(size({literal_notices})) AS n_base",
        f"array_min({literal_notices}.first_word) AS first_word",
        f"array_max({literal_notices}.first_word) AS last_word",
        f"array_join(sort_array(array_distinct({literal_notices}.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.similarity), 0D) AS score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics, and whether it passes the rules and an isolation forest tuned on `labels`."""
    statistics = stored(
        add_rule_statistics(_load_texts(spark, data_dir)).drop("text"),
        "rule-statistics",
    )
    classified = classify_quality(
        statistics, fit_quality_model(statistics, table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every occurrence of any repeated 200-byte substring.

    `n_removed_later` is the number of bytes that would be removed if first occurrences were kept.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return total(F.transform(spans_col, lambda span: span.end - span.start))

    return remove_repeats(_load_texts(spark, data_dir), keep_first=False).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        sum_span_lengths("repeated").alias("n_removed"),
        F.size("repeated").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths("later").alias("n_removed_later"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate class and the number of documents directly linked to it."""
    return link_near_duplicates(_load_texts(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are `held_out` from training to measure accuracy."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matching `benchmark` items and highest similarity."""
    detections = find_contamination(
        _load_texts(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return detections.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "array_join(matches.item_id, ',') AS items",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece ids, and whether they round-trip to the original text."""
    return encode_documents(_load_texts(spark, data_dir), load_tokenizer()).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to a model over the words in its URL."""
    classified = classify_urls(
        table(spark, data_dir, "pages"),
        fit_url_model(starter_examples.generate_url_examples(spark)),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document: counts and a digest of the `certain` spans, and a list of all spans."""
    detections = credentials.find_secrets(_load_texts(spark, data_dir))
    return detections.select(
        "doc_id", *_span_report_columns(credentials.KINDS, ("assign", "access", "hex"))
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def _span_report_columns(
    kinds: Sequence[str], counted_kinds: Sequence[str]
) -> list[Column]:
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(listed(certain_spans, kinds), 256).alias("base_sha256")
    return [
        *map(count_spans, counted_kinds),
        digest,
        listed(F.col("spans"), kinds).alias("spans"),
    ]
