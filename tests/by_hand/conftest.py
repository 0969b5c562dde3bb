"""Fixture for running a named query against small input tables."""

from __future__ import annotations

import pytest

from tests.support.compare import collect_rows


@pytest.fixture
def run(spark, folder_of):
    """Provide a query runner that returns sorted tuples, nulls first. Pass history tables without the `hist_` prefix."""

    def run_query(query, **tables):
        data_dir = folder_of(
            **{
                name if "_" in name else f"hist_{name}": rows
                for name, rows in tables.items()
            }
        )
        rows = [tuple(row.values()) for row in collect_rows(query(spark, data_dir))]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query
