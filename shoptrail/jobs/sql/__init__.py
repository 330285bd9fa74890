"""Reference queries in plain DuckDB SQL that compute each job's result with default options from the input tables.

The queries favor simplicity over scalability, and the tests compare job output against their results.
``shared`` contains the views used by multiple queries.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def _read_sql_files(folder) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(folder.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def list_statement_names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return list(_read_sql_files(_SQL_DIR))


def build_statement(job_name: str) -> str:
    """Build a job's reference query, prepending the shared views it depends on as CTEs."""
    shared_views = _read_sql_files(_SQL_DIR / "shared")
    required_views = {}

    def collect_dependencies(sql: str) -> None:
        for name, view_sql in shared_views.items():
            if name not in required_views and re.search(rf"\b{name}\b", sql):
                collect_dependencies(view_sql)
                required_views[name] = view_sql

    query = (_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8")
    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})" for name, view_sql in required_views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if required_views else query
