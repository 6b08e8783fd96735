"""Brute-force DuckDB reference queries used to validate the Spark plans.

Statements read the input tables as views. A `$name` placeholder in a file expands to the statement of that name.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_statement(name: str) -> str:
    return expand_subqueries((SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each `$name` placeholder with the named statement as a parenthesized subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)


def list_statement_names() -> set[str]:
    return {file.stem for file in SQL_FOLDER.glob("*.sql")}
