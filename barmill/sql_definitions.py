"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each package keeps them in its ``sql`` directory, one file per query. A ``$name`` placeholder expands to the
contents of ``name.sql``, so that shared subqueries are defined once.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all queries and shared subqueries that have a SQL definition."""
    return set(_files())


def load(name: str) -> str:
    """Load a query as one statement over the input tables, recursively expanding its placeholders."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {subquery: load(subquery) for subquery in template.get_identifiers()}
    )
