"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrameWriter

from tests.support.settings import settings


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan without truncating field lists or metadata."""
    explain_conf = {
        "spark.sql.maxMetadataStringLength": "100000",
        "spark.sql.debug.maxToStringFields": "999",
    }
    with settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def shuffles(plan: str) -> int:
    """Count the shuffle exchanges in a plan."""
    return len(re.findall(r"\bExchange ", plan))


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and count the rows output by its scans. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def capture_write_plans(monkeypatch) -> dict[str, str]:
    """Record the physical plan of each DataFrame subsequently written to Parquet, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans
