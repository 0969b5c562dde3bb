"""Fund tracing: cluster co-spending addresses and trace bridged funds through the transaction graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from ledgerloom.functions.binary import utxo_id
from ledgerloom.functions.columns import all_not_null, alias_columns
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.paths import find_nearest_sources
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.history import History
from ledgerloom.vocabulary import COIN_OUTPUT_TYPES


def cluster_spending_addresses(history: History) -> DataFrame:
    """Cluster spending addresses into connected components, linking those that spend in the same transaction."""
    spends = history.stored_typed("inputs", "coin").filter(all_not_null("owner_id"))
    owners = checkpoint(spends.select("tx_id", col("owner_id").alias("src")).distinct())
    # Linking each owner to one representative per transaction yields the same components as linking all pairs.
    representatives = owners.groupBy("tx_id").agg(F.min("src").alias("dst"))
    components = connected_components(lookup_join(owners, representatives, ["tx_id"]))

    members = (
        owners.select(col("src").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            *alias_columns(address="node", cluster_id=coalesce("component", "node"))
        )
    )
    sizes = components.groupBy(col("component").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    with_sizes = lookup_join(members, sizes, ["cluster_id"], "left").fillna(
        {"cluster_size": 1}
    )
    return with_sizes.select("address", "cluster_id", "cluster_size")


def find_nearest_deposits(history: History) -> DataFrame:
    """Trace bridged funds through spent coins and return each transaction reached with its nearest deposit claim."""
    coins = history.stored_typed("outputs", COIN_OUTPUT_TYPES)
    created_coins = coins.select(
        *alias_columns(utxo_id=utxo_id("tx_id", "output_index"), src="tx_id")
    ).distinct()
    spent_coins = history.stored_typed("inputs", "coin").select(
        "utxo_id", col("tx_id").alias("dst")
    )
    deposits = (
        history.stored_typed("inputs", "message")
        .select(col("tx_id").alias("node"))
        .distinct()
    )
    nearest_sources = find_nearest_sources(
        lookup_join(spent_coins, created_coins, ["utxo_id"]).select("src", "dst"),
        deposits,
    )
    return nearest_sources.select(
        *alias_columns(
            tx_id="node", hops=col("hops").cast("int"), source_tx_id="source"
        )
    )
