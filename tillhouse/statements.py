"""Reference queries: .sql files next to the jobs that define their results in DuckDB SQL over the exported tables.

They document the jobs and provide the expected results for tests. No job runs them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the job has a reference query. Estimates and models cannot be expressed as one."""
    return name in _files()


def load_statement(name: str) -> str:
    """Load NAME.sql, recursively replacing each {{other}} placeholder with the statement of that name."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{load_statement(match[1])}", sql)
