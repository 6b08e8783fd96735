"""Detection and redaction of secrets and their associated identifiers and endpoints.

High-confidence matches are always reported. Ambiguous ones, such as a short password, a username or a random-looking
token, are reported only when an interval join finds a counterpart nearby. No Python runs on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimshed.llm.frames import document_key, stored, with_struct_fields, with_findings
from swimshed.llm.spans import let, matches, redact, prefix_scan, drop_nested_spans


class CredentialPattern(NamedTuple):
    """A regex for one part of a credential. A match is valid only if it also contains a match for `check`."""

    kind: str
    role: str
    pattern: str
    hint: str = ""
    check: str = ""
    certain: bool = False


_ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+["']?"""
_SERVICE_SCHEME_PATTERN = r"jdbc:\w{1,20}|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|ldaps?|s?ftp|ssh"
_USER_KEY_PATTERN = (
    "user(?:_?name| ?_?id)?|uid|login|(?:client|app|key)_?id|account_?(?:id|name|sid)"
)

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]++",
        hint="[:=]",
        check=rf"^\w+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{8}}",
        certain=True,
    ),
    CredentialPattern("access", "identifier", "AKIA[A-Z0-9]{12,}+", certain=True),
    CredentialPattern("hex", "secret", "[0-9a-f]{32,}+", certain=True),
    CredentialPattern(
        "password",
        "secret",
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd)?|pwd|pin|secret){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}+""",
        "[:=]",
    ),
    CredentialPattern(
        "url_password", "secret", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", hint="://"
    ),
    CredentialPattern(
        "key",
        "secret",
        r"""(?<![^\s"'=:,])[\w+/-]{24,}+={0,2}""",
        "[0-9]",
        "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialPattern(
        "user",
        "identifier",
        rf"(?i)(?<![a-z])(?:{_USER_KEY_PATTERN}){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}+",
        hint="[:=]",
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]{{4,}}+",
        hint="[:=]",
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        rf"""(?<!\w)(?:(?:{_SERVICE_SCHEME_PATTERN})://|https?://[^\s/@]++@)[^\s"']++""",
        hint="://",
    ),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in CREDENTIAL_PATTERNS))

# A scope ends at a blank line or before a config section header.
_SCOPE_BREAK_PATTERN = r"\n(?=[ \t\r]*+\n|\[[^\]\n]++\]\r?\n)"


def find_secrets(
    docs: DataFrame, max_distance: int = 200, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Add credential `spans` (start, end, kind, role, certain) and the `redacted` text. Offsets are in code points.

    Long assigned secrets, access key IDs and long hexadecimal strings are `certain` and always reported, even if they
    overlap. Other secrets require an identifier or endpoint within `max_distance` characters in the same scope, and
    vice versa. These ambiguous matches are dropped if nested inside another span. Null or empty text has no spans
    and is returned unchanged. Texts are never truncated.
    """
    parts = stored(
        docs.select(
            document_key(), F.inline(_extract_credential_parts(F.col("text")))
        ).distinct(),
        "credential-parts",
    )
    confirmed = parts.filter("certain").unionByName(
        _filter_paired_parts(parts, max_distance)
    )
    annotated = with_findings(docs, confirmed.drop("scope"), "spans")
    annotated = with_struct_fields(
        annotated, F.struct(drop_nested_spans(F.col("spans")).alias("spans"))
    )
    return annotated.withColumn(
        "redacted", redact(F.col("text"), F.col("spans"), placeholder)
    )


def _extract_credential_parts(text: Column) -> Column:
    """Extract all credential parts from `text`, each tagged with its scope index."""

    def find_spans(rule: CredentialPattern) -> Column:
        labels = [
            F.lit(getattr(rule, name)).alias(name)
            for name in ("kind", "role", "certain")
        ]
        valid_matches = F.filter(
            matches(text, rule.pattern, rule.hint),
            lambda match: match.value.rlike(rule.check),
        )
        return F.transform(
            valid_matches,
            lambda match: F.struct(
                match.start.alias("start"), match.end.alias("end"), *labels
            ),
        )

    def assign_scope_ids(spans: Column) -> Column:
        scopes = prefix_scan(
            F.transform(spans, lambda span: (span.role == "break").cast("int"))
        )
        scoped = F.zip_with(
            spans, scopes, lambda span, scope: span.withField("scope", scope)
        )
        return F.filter(scoped, lambda span: span.role != "break")

    def add_scopes(parts: Column) -> Column:
        breaks = find_spans(CredentialPattern("break", "break", _SCOPE_BREAK_PATTERN))
        return F.when(
            F.size(parts) > 0,
            let(F.sort_array(F.concat(parts, breaks)), assign_scope_ids),
        )

    return let(F.concat(*map(find_spans, CREDENTIAL_PATTERNS)), add_scopes)


def _filter_paired_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return the ambiguous parts that have a counterpart within `max_distance`, using a binned interval join.

    Parts in the same bin are within `max_distance` of each other, so their padded ranges merge into one interval.
    Each part therefore joins at most one row per bin, however dense the matches are.
    """

    def explode_bins(padding: int) -> Column:
        bin_width = max_distance + 1
        return F.explode(
            F.sequence(
                *(
                    F.floor(pos / bin_width)
                    for pos in (F.col("start") - padding, F.col("end") + padding)
                )
            )
        )

    is_secret = F.col("role") == "secret"
    join_keys = ["key", "scope", "cell", "offers_secret"]
    counterparts = parts.withColumn("cell", explode_bins(0)).withColumn(
        "offers_secret", is_secret
    )
    intervals = counterparts.groupBy(*join_keys).agg(
        (F.min("start") - max_distance).alias("low"),
        (F.max("end") + max_distance).alias("high"),
    )
    candidates = (
        parts.filter("NOT certain")
        .withColumn("cell", explode_bins(max_distance))
        .withColumn("offers_secret", ~is_secret)
    )
    return (
        candidates.join(intervals, join_keys)
        .filter("start <= high AND low <= `end`")
        .select(*parts.columns)
    )
