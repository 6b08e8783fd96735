"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). Spark counts the
n-grams of all labelled documents, then each language's model is shipped to the tasks as sorted arrays of hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.llm.batches import chunk_slices, extend_hash, map_text_chunks
from swimshed.llm.calibration import fit_sigmoid, sigmoid
from swimshed.llm.frames import stored, with_struct_fields

UNDETERMINED = "und"

_DISCOUNT = 0.75
# Cost in bits of an out-of-vocabulary character; Unicode has about 2^17 letters.
_UNSEEN_BITS = 17
_CALIBRATION_FOLDS = 10


class SortedLookupTable(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is missing."""
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0)


class CharacterModel(NamedTuple):
    """Discounted conditional probabilities per n-gram (`shares`) and their total mass per context (`claimed`)."""

    shares: SortedLookupTable
    claimed: SortedLookupTable


class LanguageModel(NamedTuple):
    """Per-language character models and the coefficients that map cross-entropy to the log odds of a correct label."""

    order: int
    languages: dict[str, CharacterModel]
    slope: float = 0.0
    intercept: float = 0.0

    def cross_entropies(self, texts: pa.Array) -> np.ndarray:
        """Return the cross-entropy in bits per character for each text and language, or NaN if a text has no letters."""
        grams, gram_indices, lengths = _extract_distinct_ngrams(
            texts, self.order, np.zeros(len(texts), np.uint64)
        )
        hashes = [
            (_hash_ngrams(grams[:, -size:]), _hash_ngrams(grams[:, -size:-1]))
            for size in range(1, self.order + 1)
        ]
        has_letters = lengths > 0
        starts = (np.cumsum(lengths) - lengths)[has_letters]
        entropies = np.full((len(texts), len(self.languages)), np.nan)
        for column, model in enumerate(self.languages.values()):
            probs = 2.0**-_UNSEEN_BITS
            for gram, context in hashes:
                probs = (
                    model.shares.get(gram) + (1 - model.claimed.get(context)) * probs
                )
            entropies[has_letters, column] = (
                -np.add.reduceat(np.log2(probs)[gram_indices], starts)
                / lengths[has_letters]
            )
        return entropies


def fit_language_model(
    docs: DataFrame, order: int = 4, max_grams: int = 1_000_000
) -> LanguageModel:
    """Train a language identification model on all documents with non-null `text` and `lang`.

    To bound its size, the model keeps only the `max_grams` n-grams with the highest within-language frequency. The
    probability mass of pruned n-grams backs off to shorter contexts. For calibration, a tenth of the texts is held
    out and scored by models trained on the rest. The true language provides a positive example, and the best other
    language provides a negative example that simulates an unknown language.
    """
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.select(
        "lang", F.make_valid_utf8("text").alias("text"), is_held_out.alias("held_out")
    ).dropna()
    counts = labelled.mapInArrow(
        partial(_count_ngrams, order),
        "lang string, held_out boolean, gram string, n long",
    )
    counts = counts.withColumn(
        "final", F.explode(F.expr("IF(held_out, array(true), array(true, false))"))
    )
    counts = stored(
        counts.groupBy("final", "lang", "gram").agg(F.sum("n").alias("n")),
        "gram-counts",
    )
    gram_probs = stored(_compute_kneser_ney_shares(counts, order), "gram-shares")
    calibration_model, final_model = (
        _collect_model(gram_probs.filter(condition), order, max_grams)
        for condition in ("NOT final", "final")
    )
    return LanguageModel(
        order,
        final_model.languages,
        *_calibrate(calibration_model, labelled.filter("held_out")),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Add `lang_pred`, its `cross_entropy` in bits per character, a `score` from 0 to 1, and a `rejected` flag.

    Predicts the language with the lowest cross-entropy, breaking ties alphabetically. The score is the calibrated
    probability that the text is in that language rather than one unknown to the model; scores below `min_score` are
    rejected. Case and non-letter characters are ignored, and texts are never truncated. Texts that are null or have
    no letters are labelled `und` with score 0 and rejected, as are all texts if the model had no training data.
    """
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict(texts: pa.Array) -> pa.Array:
        entropies = np.column_stack(
            [np.full(len(texts), np.inf), model.cross_entropies(texts)]
        )
        entropies[np.isnan(entropies)] = np.inf
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        score = np.zeros(len(texts))
        score[best_index > 0] = sigmoid(
            model.slope * min_entropy[best_index > 0] + model.intercept
        )
        columns = (
            labels.take(best_index),
            pa.array(min_entropy, mask=best_index == 0),
            score,
            (best_index == 0) | (score < min_score),
        )
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "cross_entropy", "score", "rejected"]
        )

    schema = "lang_pred string, cross_entropy double, score double, rejected boolean"
    return with_struct_fields(docs, map_text_chunks(predict, schema))


def _compute_kneser_ney_shares(counts: DataFrame, order: int) -> DataFrame:
    """Compute the discounted probability (`share`) of the n-grams of every order.

    Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
    """
    model_keys = ["final", "lang"]
    counts_by_order = [counts.withColumn("seen", F.col("n"))]
    for _ in range(order - 1):
        by_suffix = counts_by_order[-1].groupBy(
            *model_keys, F.expr("substring(gram, 2)").alias("gram")
        )
        counts_by_order.append(
            by_suffix.agg(F.count("*").alias("n"), F.sum("seen").alias("seen"))
        )
    grams = reduce(DataFrame.unionByName, counts_by_order).withColumn(
        "context", F.expr("left(gram, length(gram) - 1)")
    )
    context_totals = grams.groupBy(*model_keys, "context").agg(
        F.sum("n").alias("in_context")
    )
    language_totals = counts.groupBy(*model_keys).agg(F.sum("n").alias("in_language"))
    probability = f"(n - {_DISCOUNT}D) / in_context AS share"
    frequency = "seen / in_language AS frequency"
    return (
        grams.join(context_totals, [*model_keys, "context"])
        .join(language_totals, model_keys)
        .selectExpr(*model_keys, "gram", probability, frequency)
    )


def _collect_model(gram_probs: DataFrame, order: int, max_grams: int) -> LanguageModel:
    top_grams = gram_probs.orderBy(
        F.desc("frequency"), F.length("gram"), "lang", "gram"
    ).limit(max_grams)
    table = top_grams.select(
        "lang", F.lpad("gram", order, "\0").alias("gram"), "share"
    ).toArrow()
    languages = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], lang))
        grams = _code_points("".join(lang_table["gram"].to_pylist())).reshape(-1, order)
        probs = lang_table["share"].to_numpy()
        languages[lang] = CharacterModel(
            _sum_by_hash(_hash_ngrams(grams), probs),
            _sum_by_hash(_hash_ngrams(grams[:, :-1]), probs),
        )
    return LanguageModel(order, languages)


def _calibrate(model: LanguageModel, held_out: DataFrame) -> tuple[float, float]:
    """Fit the calibration slope and intercept on all held-out texts.

    One synthetic positive and one synthetic negative keep the fit well-defined when the held-out set is empty.
    """
    samples = [(0.0, True, 1), (_UNSEEN_BITS, False, 1)]
    if model.languages:
        entropies = map_text_chunks(
            lambda texts: pa.array(model.cross_entropies(texts).tolist()),
            "array<double>",
        )
        entropy_by_language = F.map_from_arrays(
            F.array(*map(F.lit, model.languages)), entropies
        )
        min_other_entropy = (
            "array_min(map_values(map_filter(bits, (name, value) -> name != lang)))"
        )
        scored = held_out.select("lang", entropy_by_language.alias("bits"))
        labelled_scores = scored.selectExpr(
            f"stack(2, bits[lang], true, {min_other_entropy}, false) AS (bits, is_match)"
        ).dropna()
        samples += sorted(
            labelled_scores.groupBy(F.round("bits", 2), "is_match").count().collect()
        )
    return fit_sigmoid(*map(np.array, zip(*samples)))


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            docs = batch[chunk]
            languages = docs["lang"].dictionary_encode()
            doc_groups = 2 * languages.indices.to_numpy() + docs["held_out"].to_numpy(
                zero_copy_only=False
            )
            grams, gram_indices, lengths = _extract_distinct_ngrams(
                docs["text"], order, doc_groups.astype(np.uint64)
            )
            gram_groups = np.empty(len(grams), np.int32)
            gram_groups[gram_indices] = np.repeat(doc_groups, lengths)
            gram_strings = pa.array(grams.view(f"<U{order}").ravel(), pa.string())
            columns = [
                languages.dictionary.take(gram_groups // 2),
                gram_groups % 2 == 1,
                gram_strings,
                np.bincount(gram_indices),
            ]
            yield pa.record_batch(columns, ["lang", "held_out", "gram", "n"])


def _extract_distinct_ngrams(
    texts: pa.Array, order: int, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams per group, the index of the n-gram ending at each character, and each text's length.

    Texts are first normalized by lowercasing and collapsing each run of non-letters into a single space.
    """
    padded = [
        f"{' ' * (order - 1)}{(text or '').lower()} " for text in texts.to_pylist()
    ]
    codes = _code_points("".join(padded))
    starts = np.cumsum([0, *map(len, padded[:-1])])
    alphabet = np.bincount(codes) > 0
    alphabet[alphabet] = [chr(code).isalpha() for code in np.flatnonzero(alphabet)]
    is_letter = alphabet[codes]
    is_target = is_letter | np.roll(is_letter, 1)
    keep_mask = is_target.copy()
    keep_mask[starts[:, None] + np.arange(order - 1)] = keep_mask[-1] = True
    windows = sliding_window_view(
        np.where(is_letter, codes, ord(" "))[keep_mask], order
    )
    window_indices = np.flatnonzero(is_target[keep_mask][order - 1 :])
    lengths = np.add.reduceat(is_target, starts, dtype=np.int64)
    encoded_hashes = pa.array(
        _hash_ngrams(windows)[window_indices] + np.repeat(groups, lengths)
    ).dictionary_encode()
    gram_indices = encoded_hashes.indices.to_numpy()
    representative_indices = np.empty(len(encoded_hashes.dictionary), np.intp)
    representative_indices[gram_indices] = window_indices
    return windows[representative_indices], gram_indices, lengths


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    return reduce(extend_hash, grams.T, np.zeros(len(grams), np.uint64))


def _sum_by_hash(hashes: np.ndarray, values: np.ndarray) -> SortedLookupTable:
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    return SortedLookupTable(unique_hashes, np.bincount(inverse, values))
