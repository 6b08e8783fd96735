"""Filter low-quality documents with fixed rules, followed by an isolation forest over the rule statistics.

Based on Liu, Ting and Zhou, "Isolation Forest" (2008): outliers take fewer random splits to isolate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimshed.llm.batches import map_texts
from swimshed.llm.frames import bounded_sample, stored, with_struct_fields

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The characters that each statistic counts.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_non_letters": b"0123456789!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)

# The forest uses only ratio features, so length alone does not make a document an outlier. Good prose also has
# some repetition, so values below a floor are clamped to it.
_RATIOS = (
    ("word_chars", "n_words", 0.0),
    ("n_symbols", "n_words", 0.0),
    ("n_capitals", "word_chars", 0.0),
    ("n_non_letters", "word_chars", 0.0),
    ("n_dup_lines", "n_lines", 0.3),
    ("n_repeat_words", "n_words", 0.3),
    ("n_stutters", "n_words", 0.1),
)
_SCORE_STEPS = 1000


class IsolationForest(NamedTuple):
    """Complete binary trees, one per row, with the children of node i at 2i and 2i + 1.

    A node without a split routes all points to its left child. `length` holds the path length of each leaf.
    """

    feature: np.ndarray
    limit: np.ndarray
    length: np.ndarray
    usual_length: float

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, and higher for outliers."""
        rows = np.arange(len(points))
        total_lengths = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.feature, self.limit, self.length
        ):
            node = np.ones(len(points), np.intp)
            for _ in range(len(path_lengths).bit_length() - 1):
                node = 2 * node + (points[rows, features[node]] > thresholds[node])
            total_lengths += path_lengths[node - len(path_lengths)]
        return 2 ** (-total_lengths / len(self.length) / self.usual_length)


class QualityModel(NamedTuple):
    forest: IsolationForest
    threshold: float


def add_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts named in `STATISTICS`, and `base_failed`, which flags too few words or too many repeated ones.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. `n_dup_lines` counts
    duplicates of earlier lines, `n_repeat_words` counts words in a repeated 8-word window, and `n_stutters` counts
    words equal to the previous word. Null or empty text has all-zero counts and fails. Long text is never truncated.
    """
    statistics = with_struct_fields(
        docs,
        map_texts(
            _compute_text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
        ),
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return statistics.withColumn("base_failed", F.expr(failure_condition))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    n_trees: int = 200,
    rows_per_tree: int = 256,
) -> QualityModel:
    """Fit an isolation forest on at most `max_rows` labelled documents, and tune its threshold on all labelled ones.

    `labels` has `doc_id` and `quality`: 1 for good, 0 for bad. Nulls are skipped, and conflicting labels resolve to
    the lowest. Only documents that pass the fixed rules are used. The threshold minimizes misclassifications, with
    ties going to the middle candidate. If no document is labelled bad, the model rejects nothing.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    passed = statistics.where("NOT base_failed").select("doc_id", *STATISTICS)
    labelled = stored(passed.join(doc_labels, "doc_id"), "labelled-statistics")
    sample = bounded_sample(
        labelled.select("doc_id", _ratio_features().alias("ratios")), max_rows
    )
    forest = fit_isolation_forest(
        np.reshape([row.ratios for row in sample], (-1, len(_RATIOS))),
        n_trees,
        rows_per_tree,
    )
    histogram = np.zeros((2, _SCORE_STEPS + 1))
    for is_good, score_bin, count in (
        labelled.groupBy("good", F.ceil(_anomaly_score(forest) * _SCORE_STEPS))
        .count()
        .collect()
    ):
        histogram[int(is_good), score_bin] = count
    bad_accepted, good_accepted = histogram.cumsum(axis=1)
    if not bad_accepted[-1]:
        return QualityModel(forest, 1.0)
    errors = bad_accepted + good_accepted[-1] - good_accepted
    best_bins = np.flatnonzero(errors == errors.min())
    return QualityModel(forest, float(best_bins[len(best_bins) // 2] / _SCORE_STEPS))


def classify_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add the `anomaly` score, and `kept`, which is true if the fixed rules pass and the score is at most the threshold."""
    scored = with_struct_fields(
        statistics, F.struct(_anomaly_score(model.forest).alias("anomaly"))
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= model.threshold)
    )


def fit_isolation_forest(
    points: np.ndarray, n_trees: int, rows_per_tree: int
) -> IsolationForest:
    rng = np.random.default_rng(0)
    sample_size = min(rows_per_tree, len(points))
    n_leaves = 1 << max(sample_size - 1, 1).bit_length()
    shape = n_trees, n_leaves
    features = np.zeros(shape, np.intp)
    thresholds = np.full(shape, np.inf)
    path_lengths = np.zeros(shape)
    for tree in range(n_trees):
        stack = [(1, 0, points[rng.choice(len(points), sample_size, replace=False)])]
        while stack:
            node, depth, node_points = stack.pop()
            splittable_features = np.flatnonzero(
                (node_points != node_points[:1]).any(axis=0)
            )
            if node >= n_leaves or not splittable_features.size:
                path_lengths[tree, node * (n_leaves >> depth) - n_leaves] = (
                    depth + _average_path_length(len(node_points))
                )
                continue
            features[tree, node] = splittable_features[
                rng.integers(splittable_features.size)
            ]
            values = node_points[:, features[tree, node]]
            thresholds[tree, node] = rng.uniform(values.min(), values.max())
            right_mask = values > thresholds[tree, node]
            stack += [
                (2 * node, depth + 1, node_points[~right_mask]),
                (2 * node + 1, depth + 1, node_points[right_mask]),
            ]
    return IsolationForest(
        features, thresholds, path_lengths, max(_average_path_length(sample_size), 1.0)
    )


def _average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_points` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))


def _ratio_features() -> Column:
    return F.array(
        *(
            F.expr(f"greatest({numerator} / greatest({denominator}, 1), {floor}D)")
            for numerator, denominator, floor in _RATIOS
        )
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    def score(ratios: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(ratios.flatten().to_numpy().reshape(-1, len(_RATIOS)))
        )

    return F.arrow_udf(score, "double")(_ratio_features())


def _compute_text_statistics(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    n_whitespace = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
    class_counts = (
        len(data) - len(data.translate(None, chars))
        for chars in _CHARACTER_CLASSES.values()
    )
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_ids, _ = pd.factorize(np.array(words, object))
    repeat_counts = (
        len(lines) - len(set(lines)),
        _count_repeated_words(word_ids),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]),
    )
    return (
        len(words),
        len(text) - n_whitespace,
        *class_counts,
        len(lines),
        *repeat_counts,
    )


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count words in repeated windows. Window ids are built by prefix doubling, stopping early if all are unique."""
    window_ids, width = word_ids, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        window_ids, distinct = pd.factorize(
            window_ids[:-step] * len(word_ids) + window_ids[step:]
        )
        if len(distinct) == len(window_ids):
            return 0
        width += step
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    return int(np.diff(starts).clip(max=REPEAT_WINDOW).sum()) + REPEAT_WINDOW
