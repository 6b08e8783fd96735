"""Finding and redacting personal data: patterns propose spans, and boosted trees choose among them.

Everything runs as column expressions within a document's row, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimshed.llm import boosting
from swimshed.llm.calibration import fit_sigmoid, sigmoid
from swimshed.llm.frames import bounded_sample, unique_column_name, with_struct_fields
from swimshed.llm.spans import let, matches, redact, total, drop_nested_spans

# Context keywords that typically precede each kind of personal data.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|courriel|correo",
    "ip": "ip|ipv6|address|client|host|login|adresse",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|mobile|cell|fax|call|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|née?|nacid[oa]",
}
KINDS = tuple(CONTEXT_KEYWORDS)

# Preceding keywords and trailing units that indicate a number is not personal data.
_NON_PII_PATTERN = "order|invoice|isbn|serial|sku|version|build|ticket|tracking|ref|part|total|published|updated|mac"
_UNIT_PATTERN = "usd|eur|km|kg|bytes|views|units|people"

_MIN_UNCERTAIN_SPAN_CHARS = 7


class CandidatePattern(NamedTuple):
    """A regex that generates candidate spans. Matches that pass `certain` are reported regardless of model score."""

    kind: str
    pattern: str
    hint: str = "[0-9]"
    certain: Callable[[Column], Column] = lambda value: F.lit(False)


class SpanModel(NamedTuple):
    """Boosted trees, sigmoid calibration parameters for their margin, and a probability threshold for each kind."""

    trees: list
    slope: float
    intercept: float
    thresholds: dict[str, float]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        checksum = total(F.transform(F.split(F.reverse(digits), ""), luhn_term))
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        certain=lambda value: F.lit(True),
    ),
    CandidatePattern(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", certain=_is_ip_address
    ),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++", certain=_is_card_number),
    CandidatePattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain=lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    CandidatePattern(
        "email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++){1,4}+",
        hint=r"at[\]) ]",
    ),
    CandidatePattern(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])", hint=":"
    ),
    CandidatePattern(
        "phone",
        r"(?<![\w+./-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}(?!\w)",
    ),
    CandidatePattern("ssn", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
    CandidatePattern(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    CandidatePattern(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})(?!\w)",
    ),
)


def fit_span_model(
    examples: DataFrame,
    precision: float = 0.98,
    max_rows: int = 50_000,
    n_trees: int = 40,
    depth: int = 4,
) -> SpanModel:
    """Train on `text` and its ground-truth `spans` (kind, start, end), using at most `max_rows` candidate spans.

    A third of the sample is held out to calibrate probabilities and to select, for each kind, the lowest threshold of
    at least 0.5 that reaches `precision`. Null `spans` are treated as empty. Without examples, the model adds no spans.
    """
    candidates = examples.select(
        "spans", F.inline(_extract_candidate_spans(F.col("text")))
    ).filter("NOT certain")
    label_sql = "coalesce(exists(spans, s -> s.kind = kind AND s.start <= start AND `end` <= s.`end`), false)"
    sample = bounded_sample(
        candidates.selectExpr("kind", "features", f"{label_sql} AS label", "value"),
        max_rows,
    )
    if len(sample) < 2:
        return SpanModel([], 0.0, 0.0, {})
    kinds, features, labels = (
        np.array([row[name] for row in sample])
        for name in ("kind", "features", "label")
    )
    held_out = np.arange(len(sample)) % 3 == 0
    fitted_trees = boosting.fit_trees(
        features[~held_out], labels[~held_out], n_trees, depth
    )
    kinds = kinds[held_out]
    labels = labels[held_out]
    margins = boosting.predict_margins(fitted_trees, features[held_out])
    slope, intercept = fit_sigmoid(margins, labels, np.ones(len(labels)))
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind in KINDS:
        for threshold in np.arange(99, 49, -1) / 100:
            selected_labels = labels[(kinds == kind) & (probabilities >= threshold)]
            if selected_labels.size and selected_labels.mean() >= precision:
                thresholds[kind] = float(threshold)
    return SpanModel(fitted_trees, slope, intercept, thresholds)


def find_personal_data(
    docs: DataFrame, model: SpanModel, placeholder: str = "[PERSONAL]"
) -> DataFrame:
    """Add `spans` (start, end, kind, certain, probability; offsets in code points) and the `redacted` text.

    Well-formed email and IPv4 addresses, card numbers that pass the Luhn check and international phone numbers are
    `certain`, and are kept even if they overlap. Any other span must meet its kind's threshold and is dropped if nested
    in another span. Null or empty text has no spans and is returned unchanged. Long text is never truncated.
    """
    candidates_col = unique_column_name(docs, "candidates")
    margin = f"{model.slope!r}D * ({boosting.margin_sql(model.trees, 'c.features')}) + {model.intercept!r}D"
    probability = f"IF(c.certain, 1D, 1 / (1 + exp(-({margin})))) AS probability"
    scored = F.expr(
        f"transform({candidates_col}, c -> struct(c.start, c.`end`, c.kind, c.certain, {probability}))"
    )
    thresholds = F.create_map(
        *(
            F.lit(item)
            for kind in KINDS
            for item in (kind, model.thresholds.get(kind, np.inf))
        )
    )
    accepted = F.filter(
        scored, lambda span: span.certain | (span.probability >= thresholds[span.kind])
    )
    with_candidates = docs.withColumn(
        candidates_col, _extract_candidate_spans(F.col("text"))
    )
    with_spans = with_struct_fields(
        with_candidates, F.struct(drop_nested_spans(accepted).alias("spans"))
    ).drop(candidates_col)
    return with_spans.withColumn(
        "redacted", redact(F.col("text"), F.col("spans"), placeholder)
    )


def _extract_candidate_spans(text: Column) -> Column:
    def find_candidates(pattern: CandidatePattern) -> Column:
        def tag_match(match: Column) -> Column:
            return match.withField("kind", F.lit(pattern.kind)).withField(
                "certain", pattern.certain(match.value)
            )

        return F.transform(matches(text, pattern.pattern, pattern.hint), tag_match)

    candidates = F.concat(*map(find_candidates, CANDIDATE_PATTERNS))
    eligible = F.filter(
        candidates,
        lambda span: span.certain | (F.length(span.value) >= _MIN_UNCERTAIN_SPAN_CHARS),
    )
    return F.transform(
        eligible,
        lambda span: span.withField(
            "features", F.when(~span.certain, _extract_span_features(span))
        ),
    )


def _extract_span_features(span: Column) -> Column:
    """Build a feature vector from the span's kind, format and surrounding words."""

    def is_preceded_by(keywords: str) -> Column:
        return span.before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^0-9\n]{{0,20}}$"
        )

    value = span.value
    kind_flags = [span.kind == kind for kind in KINDS]
    counts = [
        F.regexp_count(value, F.lit(pattern))
        for pattern in (".", "[0-9]", "[0-9]+", "[A-Za-z]", " ", "-", r"\.", ":")
    ]
    digit_run_lengths = [
        F.length(F.regexp_extract(text, "[0-9]+", 0))
        for text in (value, F.reverse(value))
    ]
    format_flags = [
        value.rlike(pattern)
        for pattern in (r"^\(", "^0", "::", r"[\[(]at[\])]", r"\Wdot\W")
    ]
    has_keyword = F.coalesce(
        *(
            F.when(span.kind == kind, is_preceded_by(keywords))
            for kind, keywords in CONTEXT_KEYWORDS.items()
        )
    )
    context_flags = [
        has_keyword,
        is_preceded_by(_NON_PII_PATTERN),
        span.after.rlike(rf"(?i)^ ?(?:{_UNIT_PATTERN})\b"),
    ]
    return F.array(
        *(
            feature.cast("double")
            for feature in (
                *kind_flags,
                *counts,
                *digit_run_lengths,
                *format_flags,
                *context_flags,
            )
        )
    )
