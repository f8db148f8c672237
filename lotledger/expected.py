"""Reference SQL queries for validating job output with DuckDB.

The queries are stored in ``sql`` directories next to the jobs and read the input tables as views of
the same names. A ``{{name}}`` placeholder expands to the contents of another SQL file.
"""

import re
from functools import cache
from pathlib import Path


def load_expected_sql(name: str) -> str | None:
    """Load ``name.sql`` with its placeholders expanded, or return None if it doesn't exist."""
    path = _find_sql_files().get(name)
    if path is None:
        return None
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_expected_sql(match[1]),
        path.read_text("utf-8"),
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
