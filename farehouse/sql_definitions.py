"""Reference SQL, in DuckDB's dialect, that defines the expected results of the built-in queries.

A query ``name`` in a package's ``queries`` module is defined by ``sql/name.sql`` in that package.
The definitions favour clarity over speed, and the tests validate the Spark code against them. They
read a data directory's tables as views and use the shared CTEs in ``terms.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_TERMS_PATH = Path(__file__).with_name("terms.sql")


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's full reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_common_terms(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def prepend_common_terms(statement: str) -> str:
    """Prepend the shared CTEs in ``terms.sql`` to a statement."""
    return f"{_TERMS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
