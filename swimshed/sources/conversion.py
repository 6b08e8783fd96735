"""Cast raw string fields to typed columns, preserving values that fail to parse."""

from __future__ import annotations

from collections.abc import Mapping

from swimshed.sources.schemas import Columns

UNREADABLE_COLUMN = "unreadable_values"


def build_cast_expressions(raw_exprs: Mapping[str, str], schema: Columns) -> list[str]:
    """Build SQL casts from raw strings. Values that fail to cast become null and are kept in `UNREADABLE_COLUMN`."""
    cast_exprs = {
        name: f"try_cast({raw_exprs[name]} AS {data_type})"
        for name, data_type in schema.items()
    }
    error_exprs = (
        f"if({cast_exprs[name]} IS NULL AND trim({raw_exprs[name]}) != '', '{name}=' || {raw_exprs[name]}, NULL)"
        for name, data_type in schema.items()
        if data_type != "string"
    )
    unreadable_expr = f"nullif(concat_ws({', '.join([repr('; '), *error_exprs])}), '') AS {UNREADABLE_COLUMN}"
    return [
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        unreadable_expr,
    ]
