"""SQL reference implementations of the queries, used to validate the Spark jobs.

Each `.sql` file is one DuckDB SELECT over the extracts. It may reference another file by name, so
each rule is defined only once.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_definition(name: str) -> str:
    """Return the complete SQL statement for the named file, including its dependencies."""
    if name not in _SQL_FILES:
        raise KeyError(f"there is no {name}.sql")
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prepend the SQL files that `query` depends on as common table expressions (CTEs)."""
    dependencies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _SQL_FILES and name not in dependencies:
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                resolve_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    resolve_dependencies(query)
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in (dependencies | {"answer": query}).items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM answer"
