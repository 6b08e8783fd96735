"""Column expressions for parsing GTFS times and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_TIME_SEC = 100 * 3600 - 1


def parse_time_seconds(time_str: str) -> Column:
    """Parse H:MM:SS or HH:MM:SS into seconds since the start of the service day, or null if malformed.

    Leading and trailing spaces are ignored, and hours may exceed 23.
    """
    trimmed = f"rtrim({time_str})"
    return F.expr(
        rf"""
        CASE WHEN {time_str} RLIKE r'\A *\d\d?:[0-5]\d:[0-5]\d *\z'
             THEN int(substring_index({time_str}, ':', 1)) * 3600
                  + int(substr({trimmed}, -5, 2)) * 60 + int(substr({trimmed}, -2)) END"""
    )


def may_be_in_time_range(time_str: str, start_sec: int, end_sec: int) -> Column:
    """Prefilter times with a cheap string comparison. Matches all valid times in range, with few false positives."""
    start, end = (
        min(max(seconds, 0), _MAX_TIME_SEC) for seconds in (start_sec, end_sec)
    )
    start_str, end_str = (
        f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
        for seconds in (start, end)
    )
    return F.expr(
        f"lpad(trim({time_str}), 8, '0') BETWEEN '{start_str}' AND '{end_str}'"
    )


def is_blank(text: str) -> Column:
    return F.expr(f"coalesce(trim({text}), '') = ''")


def parse_date(date_str: str) -> Column:
    """Parse an eight-digit YYYYMMDD string into a date, or null if it is malformed or not a valid date."""
    iso_date = f"concat_ws('-', substr({date_str}, 1, 4), substr({date_str}, 5, 2), substr({date_str}, 7, 2))"
    return F.expr(
        rf"CASE WHEN {date_str} RLIKE r'\A(?!0000)\d{{8}}\z' THEN try_cast({iso_date} AS date) END"
    )
