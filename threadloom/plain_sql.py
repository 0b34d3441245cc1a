"""Reference SQL for the queries, stored next to their Spark code as `<query>.sql`.

Each file is a straightforward DuckDB query that is not optimized for scale. Tests compare the Spark
jobs against these queries. A file can reference another with a `{{ name }}` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def expand_sql_references(sql: str) -> str:
    """Inline the query referenced by each `{{ name }}` placeholder as a subquery."""
    return re.sub(r"\{\{ (\w+) \}\}", lambda match: f"(\n{render_sql(match[1])})", sql)


def render_sql(name: str) -> str:
    """Return the named query's SQL with all references expanded."""
    return expand_sql_references(sql_files()[name].read_text(encoding="utf-8"))
