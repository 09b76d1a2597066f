"""Reference DuckDB SQL for some corpus queries, used to validate their results by brute force."""

from collections.abc import Callable
from pathlib import Path


def sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL over the ``documents`` view, or None if it has none."""
    sql_path = Path(__file__).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
