"""Compare results regardless of row order."""

from __future__ import annotations

import duckdb
import pytest

from ledgerloom.sql import load_expected_sql
from tests.support.folders import INPUT_TABLES


def collect_rows(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a DuckDB statement against the input tables in `data_dir` and return the rows."""
    with duckdb.connect() as connection:
        for name, table in INPUT_TABLES.items():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table.path(data_dir)}'"
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        return [
            (name, value is None, value)
            for name, value in sorted(row.items())
            if name not in float_columns
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx_values = {
            name: pytest.approx(expected_row[name], rel=1e-9)
            for name in float_columns
            if expected_row[name] is not None
        }
        assert actual_row == expected_row | approx_values


def assert_matches_sql(df, query, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of the query's reference SQL on `data_dir`."""
    assert_same_rows(collect_rows(df), run_sql(load_expected_sql(query), data_dir))
