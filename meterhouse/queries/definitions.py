"""Reference implementations of the queries in DuckDB SQL, defined over the input tables.

They favour clarity over scalability, and the tests compare the Spark results against them. Each SQL
file declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """List the queries and shared CTEs that have a SQL definition."""
    file_names = (file.name for file in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    lines = (
        line
        for line in _read_sql(name).splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    )
    direct_deps = [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )
