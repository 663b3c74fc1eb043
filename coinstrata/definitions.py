"""Reference SQL for the queries, used to cross-check results with a second engine (DuckDB).

Each package stores its definitions in its ``sql`` directory. A ``${name}`` placeholder expands to
the subquery defined in ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query ``name`` has a SQL definition."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Return the SQL for ``name`` with subqueries inlined, over views named after input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {subquery: f"({load_sql(subquery)})" for subquery in template.get_identifiers()}
    )
