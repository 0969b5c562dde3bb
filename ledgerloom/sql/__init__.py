"""Reference DuckDB SQL that defines the expected query results for the tests.

A query's SQL is in `sql/<query name>.sql` next to its module. An `@include NAME` line expands to the common
table expressions in this package's `NAME.sql`. The SQL favours clear correctness over performance.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def load_expected_sql(query: Callable, part: str | None = None) -> str | None:
    """Load the reference SQL for a query function, or return None if it has no exact expected result.

    If only some columns have exact expected values, pass the name of their SQL statement as `part`.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{part or query.__name__}.sql"
    return _expand_includes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def _expand_includes(sql: str) -> str:
    def load_include(match: re.Match[str]) -> str:
        return _expand_includes(
            (files(__name__) / f"{match[1]}.sql").read_text("utf-8").rstrip()
        )

    return re.sub(r"@include (\w+)", load_include, sql)
