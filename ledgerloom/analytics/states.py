"""Contract state version history, with continuity checks between consecutive versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from ledgerloom.functions.binary import parse_utxo_id, to_hex
from ledgerloom.functions.columns import all_not_null, alias_columns
from ledgerloom.operators.grouping import max_row_by, union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
)
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.history import History

_ORDER_COLUMNS = ("block_height", "tx_index", "tx_id")


def build_state_versions(history: History) -> DataFrame:
    """Return one row per contract and transaction that set its state, with the state's valid height range.

    `link` is `first` for a contract's first version. For later versions it shows whether the spent UTXO
    is the previous version's output (`linked`), a different output (`broken`), or unparseable (`unknown`).
    """
    columns = ("block_height", "tx_index", "state_root")
    inputs_df = history.typed("inputs", "contract", "contract_id", "utxo_id")
    updates_df = lookup_join(
        history.typed("outputs", "contract", *columns, "input_index"),
        inputs_df,
        ["tx_id", "input_index"],
    )
    outputs_df = union_all(
        [
            history.typed("outputs", "contract_created", *columns, "contract_id"),
            updates_df,
        ]
    )
    versions_df = max_row_by(
        outputs_df.filter(all_not_null("contract_id")),
        ["contract_id", "tx_id"],
        ["output_index"],
    )

    window_args = {
        "keys": ["contract_id"],
        "order": _ORDER_COLUMNS,
        "bucket": bucket_by_number("block_height"),
    }
    previous_version = RunningAggregate(
        F.max, struct(*_ORDER_COLUMNS, "output_index"), inclusive=False
    )
    next_height = RunningAggregate(F.min, "block_height", inclusive=False)
    numbered_df = add_running_aggregates(
        checkpoint(versions_df),
        **window_args,
        version_number=RunningAggregate(F.sum, lit(1)),
        previous=previous_version,
    )
    intervals_df = add_running_aggregates(
        checkpoint(numbered_df), **window_args, descending=True, valid_to=next_height
    )

    spent_utxo = parse_utxo_id("utxo_id")
    parsed_df = intervals_df.withColumns(
        {
            "spent_tx_id": to_hex(spent_utxo["tx_id"]),
            "spent_output_index": spent_utxo["output_index"],
        }
    )
    link_status = (
        when(col("version_number") == 1, "first")
        .when(isnull("spent_tx_id"), "unknown")
        .when(
            expr(
                "spent_tx_id = previous.tx_id AND spent_output_index = previous.output_index"
            ),
            "linked",
        )
        .otherwise("broken")
    )
    version_columns = (
        "contract_id",
        "version_number",
        "tx_id",
        "output_index",
        "state_root",
    )
    validity_columns = alias_columns(valid_from="block_height", valid_to="valid_to")
    return parsed_df.select(
        *version_columns,
        *validity_columns,
        "spent_tx_id",
        "spent_output_index",
        link_status.alias("link"),
    )
