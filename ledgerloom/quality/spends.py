"""Validate coin inputs against the outputs they spend, and outputs against the inputs that fund them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, struct, when

from ledgerloom.functions.binary import utxo_id
from ledgerloom.functions.columns import alias_columns, collect_true_names, record
from ledgerloom.functions.integers import total, unsigned
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.history import PLACES, History
from ledgerloom.vocabulary import BASE_ASSET_HEX, COIN_OUTPUT_TYPES


def find_invalid_spends(history: History) -> DataFrame:
    """Return one row per invalid coin input and `problem`.

    `unknown_coin`: the referenced UTXO is not stored. `double_spend`: an earlier input spends the same UTXO.
    `spent_early`: the spending transaction does not come after the one that created the UTXO. `mismatch`: the
    input's amount, asset or owner differs from the UTXO's.
    """
    spend_position = struct(*PLACES["inputs"], "tx_id")
    tx_position = struct(*PLACES["transactions"])
    created_coins = history.stored_typed("outputs", COIN_OUTPUT_TYPES).select(
        *alias_columns(
            utxo_id=utxo_id("tx_id", "output_index"),
            made_in=tx_position,
            worth=record(amount="amount", asset_id="asset_id", owner_id="to_address"),
        )
    )
    spent_coins = (
        history.stored_typed("inputs", "coin")
        .dropna(subset="utxo_id")
        .select("utxo_id", spend_position.alias("first"))
    )
    coin_lookup = (
        union_all([created_coins, spent_coins])
        .groupBy("utxo_id")
        .agg(*(F.min(name).alias(name) for name in ("made_in", "worth", "first")))
        .dropna(subset="first")
    )
    checks = {
        "unknown_coin": isnull("made_in"),
        "double_spend": spend_position > col("first"),
        "spent_early": tx_position <= col("made_in"),
        "mismatch": struct("amount", "asset_id", "owner_id") != col("worth"),
    }
    problem_column = explode(collect_true_names(checks)).alias("problem")
    inputs = history.typed(
        "inputs", "coin", *PLACES["inputs"], "utxo_id", "amount", "asset_id", "owner_id"
    )
    joined_df = lookup_join(inputs, coin_lookup, ["utxo_id"], "left")
    return joined_df.select(
        "tx_id", "input_index", problem_column, "block_height", "utxo_id"
    )


def find_unfunded_outputs(history: History) -> DataFrame:
    """Return transactions whose coin and change outputs exceed their inputs for an asset.

    The chain rejects such transactions, so each result indicates missing or corrupt rows. Variable outputs are
    funded by contracts and are excluded.
    """
    amount = unsigned("amount")
    asset_id = when(col("type") == "message", BASE_ASSET_HEX).otherwise(col("asset_id"))
    inputs = history.typed("inputs", ("coin", "message"), "type", "asset_id", "amount")
    outputs = history.typed(
        "outputs", ("coin", "change"), "block_height", "asset_id", "amount"
    )
    movements = union_all(
        [
            inputs.withColumns({"asset_id": asset_id, "brought": amount}),
            outputs.withColumn("paid_out", amount),
        ]
    )
    aggregates = alias_columns(
        block_height=F.min("block_height"),
        brought=total("brought"),
        paid_out=total("paid_out"),
    )
    return (
        movements.groupBy("tx_id", "asset_id")
        .agg(*aggregates)
        .filter("asset_id IS NOT NULL AND paid_out > brought")
    )
