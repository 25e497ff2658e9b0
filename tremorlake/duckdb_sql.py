"""DuckDB SQL reference implementations used to verify query results in tests.

Each query's SQL is stored next to its module in `sql/<query>.sql` and uses the shared views in
`duckdb_views.sql`. It references input tables by name and returns timezone-naive UTC timestamps.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def with_views(statement: str) -> str:
    """Prepend the shared views as CTEs to make the statement a self-contained query."""
    views = (files(__package__) / "duckdb_views.sql").read_text()
    return f"WITH\n{views}\nSELECT * FROM (\n{statement}\n)"


def get_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL file (not expressible in SQL)."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_views(sql_path.read_text()) if sql_path.is_file() else None
