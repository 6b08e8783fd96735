"""Column expressions for display names and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def metro_short_name(key: str, title: str, override: str) -> Column:
    """Return the override if set, else a hyphenated title up to its first hyphen, else the capitalised key."""
    return F.expr(f"""
        CASE WHEN {override} IS NOT NULL THEN {override}
             WHEN contains({title}, '-') THEN substring_index({title}, '-', 1)
             ELSE upper(left({key}, 1)) || lower(substr({key}, 2)) END""")


def build_caption(*names: str) -> Column:
    """Join names with underscores. Captions can collide, so do not use them as keys."""
    return F.concat_ws("_", *(F.expr(f"coalesce({name}, 'None')") for name in names))


def build_file_stem(*names: str) -> Column:
    """Build a file stem from the caption that is unique to these names, even on case-insensitive file systems.

    Short names of capitalised alphanumeric words are unchanged. Others are sanitized and get a hash suffix.
    """
    is_safe = " AND ".join(
        rf"length({name}) <= 100 AND {name} RLIKE r'\A[A-Z0-9][a-z0-9]*+( [A-Z0-9][a-z0-9]*+)*+\z'"
        for name in names
    )
    sanitized = F.regexp_replace(
        build_caption(*names), r"^[^A-Za-z0-9]|[^\w ]", "-"
    ).substr(1, 150)
    digest = F.sha2(F.to_json(F.array(*names)), 256).substr(1, 24)
    return F.when(F.expr(is_safe), build_caption(*names)).otherwise(
        F.concat_ws("~", sanitized, digest)
    )
