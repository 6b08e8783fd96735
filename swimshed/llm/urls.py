"""URL filtering: static rules first, then logistic regression on hashed character n-grams.

Pages are classified using only column expressions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimshed.llm.calibration import sigmoid
from swimshed.llm.frames import bounded_sample, literal_array, with_struct_fields
from swimshed.llm.spans import let

NGRAM_SIZES = (3, 4, 5)

_URL_PARTS = ("host", "path")
_URL_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Logistic regression coefficients for the log odds of being blocked: a bias and one weight per hash bucket."""

    bias: float
    weights: np.ndarray


def fit_url_model(
    examples: DataFrame,
    num_buckets: int = 2**14,
    max_rows: int = 20_000,
    l2_penalty: float = 1e-4,
    steps: int = 300,
) -> UrlModel:
    """Train on at most `max_rows` rows of `url` and `blocked`, skipping nulls. Empty input gives an allow-all model."""
    labelled = with_struct_fields(
        examples.select("url", "blocked").dropna(), _parse_url(F.col("url"))
    )
    hashed = labelled.select(
        "blocked", *(_hash_ngrams(part, num_buckets).alias(part) for part in _URL_PARTS)
    )
    sample = bounded_sample(hashed, max_rows)
    if not sample:
        return UrlModel(0.0, np.zeros(num_buckets))
    # Model the bias as an extra bucket that is present in every row.
    features = [
        (i, ngrams)
        for i, row in enumerate(sample)
        for ngrams in (row.host, row.path, [num_buckets])
    ]
    entries = (
        (i, bucket, len(ngrams) ** -0.5) for i, ngrams in features for bucket in ngrams
    )
    sparse_matrix = np.fromiter(
        entries, [("row", int), ("bucket", int), ("value", float)]
    )
    row_ids, bucket_ids, values = (
        sparse_matrix[name].copy() for name in sparse_matrix.dtype.names
    )
    labels = np.array([example.blocked for example in sample])
    weights = np.zeros(num_buckets + 1)
    velocity = np.zeros(num_buckets + 1)
    for _ in range(steps):
        errors = sigmoid(np.bincount(row_ids, weights[bucket_ids] * values)) - labels
        gradient = (
            np.bincount(bucket_ids, errors[row_ids] * values) / len(sample)
            + l2_penalty * weights
        )
        velocity = 0.96 * velocity - 2 * gradient
        weights += velocity
    return UrlModel(float(weights[-1]), weights[:-1].round(4))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `host` and `path` of `url`, the matched `rule`, the model's `block_probability` and the `verdict`.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a page is blocked
    when its probability exceeds `threshold`. A null URL, or one without `://`, has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    matched_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matched_rule = F.when(is_match, rule_struct).otherwise(matched_rule)
    weights = literal_array(model.weights, "double")

    def score_ngrams(ngrams: Column) -> Column:
        weight_sum = F.aggregate(
            ngrams, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return weight_sum / F.sqrt(F.greatest(F.size(ngrams), F.lit(1)))

    part_scores = F.transform(
        F.array(*(_hash_ngrams(part, len(model.weights)) for part in _URL_PARTS)),
        score_ngrams,
    )
    probability = let(
        part_scores,
        lambda scores: 1 / (1 + F.exp(-(scores[0] + scores[1] + model.bias))),
    )
    result_fields = F.struct(
        matched_rule["name"].alias("rule"), probability.alias("block_probability")
    )
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    scored = with_struct_fields(
        with_struct_fields(pages, _parse_url(F.col("url"))), result_fields
    )
    return scored.withColumn(
        "verdict", F.coalesce(matched_rule["verdict"], model_verdict)
    )


def _parse_url(url: Column) -> Column:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    lowercase_host = F.translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.struct(lowercase_host.alias("host"), path.alias("path"))


def _hash_ngrams(part: str, num_buckets: int) -> Column:
    """Hash the n-grams of a host or path, after replacing digit sequences with 0 and punctuation with a space."""
    padded = F.concat(
        F.lit(" "), F.regexp_replace(F.lower(part), "[0-9]+", "0"), F.lit(" ")
    )
    normalized = F.regexp_replace(padded, r"[^\p{L}0]+", " ")
    ngrams = F.concat(
        *(
            F.regexp_extract_all(normalized, F.lit(f"(?=(.{{{size}}}))."), 1)
            for size in NGRAM_SIZES
        )
    )
    return F.transform(ngrams, lambda ngram: F.pmod(F.hash(ngram), F.lit(num_buckets)))
