"""Reference implementations of the queries in DuckDB SQL, used to cross-check results in tests.

Each statement is a file in the `sql` directory of the package that implements the query. A
`-- uses: a, b` line makes other statements available to it as common table expressions (CTEs).
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def plain_sql(name: str) -> str:
    """Return the named statement with its dependencies as CTEs, so it reads only input tables."""
    *dependencies, statement = _resolve_dependencies(name, {}).items()
    if not dependencies:
        return statement[1]
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement[1]})"


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    """Add a statement to `resolved` after recursively adding its dependencies."""
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    for line in DEPENDENCY_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _resolve_dependencies(dependency, resolved)
    resolved.setdefault(name, sql)
    return resolved
