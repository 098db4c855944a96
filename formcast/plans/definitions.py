"""Reference queries that define each job's result in plain DuckDB SQL, independently of the Spark code.

Each `.sql` file queries the input tables. A `-- uses: a, b` line declares dependencies on other
`.sql` files, so shared logic such as team form is defined once.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def has_definition(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _load_sql_files()


def build_definition_sql(name: str) -> str:
    """Build the named query as a single statement over the input tables, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    dependencies = [
        dep
        for direct_dep in (uses_match[1].split(", ") if uses_match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.parent.rglob("*.sql")
    }
