"""DuckDB reference queries for the results that can be expressed in SQL.

The queries favour clarity over scalability. Tests validate the jobs' output against them.
"""

from __future__ import annotations

from importlib.resources import files


def statement(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
