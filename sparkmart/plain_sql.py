"""Reference implementations of the jobs in plain DuckDB SQL.

The queries are stored in each package's `sql` folder. They ignore scale and storage concerns, which
makes them easy to review; the tests compare job output against them. A `-- uses: a, b` directive on
the first line makes the queries `a` and `b` available as CTEs.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE_RE = re.compile(r"-- uses: (.+)")


def load_sql(name: str) -> str:
    """Load the named query with its dependencies prepended as CTEs."""
    query = SQL_FILES[name].read_text()
    ctes = ",\n".join(
        f"{dep} AS (\n{SQL_FILES[dep].read_text()})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    directive = _USES_DIRECTIVE_RE.match(SQL_FILES[name].read_text())
    direct_deps = directive.group(1).split(", ") if directive else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )
