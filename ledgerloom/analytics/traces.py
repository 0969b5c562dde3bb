"""Reconstruct each transaction's contract call tree from its flat receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, least, lit, when

from ledgerloom.functions.columns import alias_columns, record
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
)
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.history import History

# A transaction with fewer receipts than this is traced within one task.
RECEIPTS_PER_TASK = 2**16

_FRAME_RECEIPT_TYPES = ("call", "return", "return_data")
_UNCLOSED_FRAME_INDEX = 2**31


def build_call_frames(
    history: History, receipts_per_task: int = RECEIPTS_PER_TASK
) -> DataFrame:
    """Return one row per call with its `depth`, parent call, closing receipt and `reentrant` flag.

    A call opens a frame and a return closes the innermost open one, if any. Every property is a running
    sum, minimum or maximum over the receipts, so no stack is needed. Cost scales with each transaction's
    size: normal transactions share a single shuffle, while oversized ones are bucketed to avoid skew.
    """
    receipts_df = history.typed(
        "receipts", _FRAME_RECEIPT_TYPES, "type", "to_contract_id"
    )
    # Receipt indexes are unique within a transaction, so the maximum index bounds its size.
    oversized_txs = measure(
        receipts_df.filter(col("receipt_index") >= receipts_per_task)
        .select("tx_id")
        .distinct()
    )
    frames_df = _resolve_frames(
        lookup_join(receipts_df, oversized_txs, ["tx_id"], "left_anti"), bucket=None
    )
    if oversized_txs.row_count:
        return frames_df.union(
            _resolve_frames(
                lookup_join(receipts_df, oversized_txs, ["tx_id"], "left_semi"),
                bucket_by_number("receipt_index"),
            )
        )
    return frames_df


def _resolve_frames(receipts_df: DataFrame, bucket: Column | None) -> DataFrame:
    def add_aggregates(
        df: DataFrame,
        *keys: str,
        descending: bool = False,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        df = df if bucket is None else checkpoint(df)
        return add_running_aggregates(
            df,
            keys=["tx_id", *keys],
            order=["receipt_index"],
            bucket=bucket,
            descending=descending,
            **aggregates,
        )

    index = col("receipt_index")
    is_call = col("type") == "call"

    # Ignore unmatched returns: exactly those that take the call/return balance to a new negative minimum.
    receipts_df = add_aggregates(
        receipts_df, balance=RunningAggregate(F.sum, when(is_call, 1).otherwise(-1))
    )
    receipts_df = add_aggregates(receipts_df, low=RunningAggregate(F.min, "balance"))
    open_frames = (col("balance") - least("low", lit(0))).cast("int")
    receipts_df = receipts_df.withColumns(
        {
            "open_frames": open_frames,
            "depth": open_frames + when(is_call, 0).otherwise(1),
        }
    )

    # After any receipt, the current frame is the latest call with the same open frame count.
    receipts_df = add_aggregates(
        receipts_df.drop("balance", "low"),
        "open_frames",
        current=RunningAggregate(F.max, when(is_call, index)),
    )
    receipts_df = add_aggregates(
        receipts_df,
        previous=RunningAggregate(
            F.max, record(index=index, current="current"), inclusive=False
        ),
    )
    receipts_df = add_aggregates(
        receipts_df,
        "depth",
        descending=True,
        end_index=RunningAggregate(F.min, when(~is_call, index)),
    )

    # A call is reentrant if an earlier call to the same contract ends after it starts.
    frame_end = coalesce("end_index", lit(_UNCLOSED_FRAME_INDEX))
    calls_df = add_aggregates(
        receipts_df.filter(is_call),
        "to_contract_id",
        open_until=RunningAggregate(F.max, frame_end, inclusive=False),
    )
    columns = alias_columns(
        parent_index="previous.current",
        end_index="end_index",
        reentrant=(
            isnotnull("to_contract_id") & (col("open_until") > index)
        ).eqNullSafe(True),
    )
    return calls_df.select(
        "tx_id", "receipt_index", "to_contract_id", "depth", *columns
    )
