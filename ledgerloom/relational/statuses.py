"""Update stale transaction statuses using reports from executors, nodes and clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

from ledgerloom.functions.columns import record
from ledgerloom.functions.names import parse_reported_status
from ledgerloom.sources.tables import save_tables
from ledgerloom.vocabulary import FINAL_STATUSES

_STATUS_REPORT_TYPE = "STRUCT<status_time TIMESTAMP, update_id BIGINT, status STRING>"


def with_parsed_status(updates: DataFrame) -> DataFrame:
    """Add a `status` column parsed from `status_text`, null where the text is not recognized."""
    return updates.withColumn("status", parse_reported_status("status_text"))


def merge_statuses(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest valid update to each deduplicated transaction whose status is not final.

    Adds two columns: `previous_status`, and `status_report` holding the applied update. When the result is
    merged again, `status_report` prevents an older, late-arriving update from overwriting a newer one.
    """
    latest_updates = (
        with_parsed_status(updates)
        .dropna(subset="status")
        .groupBy("tx_id")
        .agg(
            F.max(
                record(
                    status_time="status_time", update_id="update_id", status="status"
                )
            ).alias("latest")
        )
    )
    previous_report = (
        col("status_report")
        if "status_report" in transactions.columns
        else lit(None).cast(_STATUS_REPORT_TYPE)
    )
    report = when(col("status").isin(*FINAL_STATUSES), previous_report).otherwise(
        greatest(previous_report, "latest")
    )
    merged = transactions.join(latest_updates, "tx_id", "left").withColumns(
        {
            "status": coalesce(report["status"], "status"),
            "previous_status": col("status"),
            "status_report": report,
        }
    )
    return merged.drop("latest")


def write_merged_statuses(
    transactions: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Write the merged `transactions` and the `invalid_updates` as new tables in `folder`; return `transactions`."""
    invalid_updates = (
        with_parsed_status(updates).filter(isnull("status")).drop("status").distinct()
    )
    saved_tables = save_tables(
        folder,
        transactions=merge_statuses(transactions, updates),
        invalid_updates=invalid_updates,
    )
    return saved_tables["transactions"]
