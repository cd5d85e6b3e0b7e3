"""Load the reference DuckDB `.sql` files that tests use to compute expected query results.

Each file is named after what it computes. It may read the input tables and the files listed in its `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def list_spec_names() -> list[str]:
    """Return the names of all SQL files, including those used only as dependencies."""
    return list(_SQL_FILES)


def load_spec_sql(name: str) -> str:
    """Load the named SQL file as a self-contained statement with its dependencies inlined."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Prepend the statement's direct and transitive dependencies as common table expressions (CTEs)."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", statement, re.MULTILINE))
        ):
            if name not in dependencies:
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statement})"
        for name, statement in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
