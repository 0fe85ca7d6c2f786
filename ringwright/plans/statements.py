"""Load the reference DuckDB SQL statements that tests compare job results against.

Each statement is stored next to its job as ``<job>.sql`` and may reference another as ``${name}``.
"""

import re
from pathlib import Path


def find_statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    return expand_subqueries(find_statement_files()[name].read_text(encoding="utf-8"))
