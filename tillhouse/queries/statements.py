"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The SQL favours readability over performance and shares no code with the Spark implementation, so
it provides an independent check of the results. ``{{name}}`` expands to ``sql/shared/<name>.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_sql(query_name: str) -> bool:
    return (_SQL_FOLDER / f"{query_name}.sql").is_file()


def load_sql(query_name: str) -> str:
    """Load the query's SQL as a self-contained statement, with shared subqueries inlined."""
    return _expand_subqueries(
        (_SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def _expand_subqueries(sql: str) -> str:
    def load_subquery(match: re.Match) -> str:
        subquery_path = _SQL_FOLDER / "shared" / f"{match[1]}.sql"
        return f"(\n{_expand_subqueries(subquery_path.read_text(encoding='utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)
