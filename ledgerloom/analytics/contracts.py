"""Contract analytics: deployments, usage, rankings and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    when,
)

from ledgerloom.analytics.chain import activity_date
from ledgerloom.functions.columns import (
    all_not_null,
    alias_columns,
    coalesce_zero,
    map_values_by_lookup,
)
from ledgerloom.functions.integers import total, unsigned
from ledgerloom.lookups.summaries import payer
from ledgerloom.operators.grouping import min_row_by
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.page_rank import page_rank
from ledgerloom.operators.reach import count_reachable_members
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.history import PLACES, History
from ledgerloom.vocabulary import FAILURE_RECEIPT_TYPES, ZERO_ID_HEX


def compute_daily_calls(history: History) -> DataFrame:
    """Count calls, transactions, failures and users per called contract and day, with a daily rank by call count."""
    group_keys = ["contract_id", "activity_date"]
    calls = history.typed(
        "receipts", "call", "from_contract_id", "to_contract_id", "block_time"
    )
    calls_per_tx = checkpoint(
        calls.filter(all_not_null("to_contract_id"))
        .groupBy(col("to_contract_id").alias("contract_id"), activity_date(), "tx_id")
        .agg(
            *alias_columns(
                calls=count("*"),
                direct=count_if(col("from_contract_id") == ZERO_ID_HEX),
            )
        )
    )
    failed_txs = history.tx_ids("failed").withColumn("failed", lit(True))
    aggregates = alias_columns(
        call_count=F.sum("calls"),
        direct_calls=F.sum("direct"),
        transaction_count=count("*"),
        failed_transactions=count("failed"),
    )
    daily = checkpoint(
        lookup_join(calls_per_tx, failed_txs, ["tx_id"], "left")
        .groupBy(*group_keys)
        .agg(*aggregates)
    )

    owners = (
        history.stored_typed("inputs", "coin")
        .filter(all_not_null("owner_id"))
        .select("tx_id", "owner_id")
        .distinct()
    )
    user_counts = count_reachable_members(
        calls_per_tx, owners, group_keys, link="tx_id", member="owner_id"
    )

    # n calls yield at most sqrt(2n) distinct call counts, so ranking those keeps the window small.
    rank_window = Window.partitionBy("activity_date").orderBy(desc("call_count"))
    num_ranked_higher = F.sum("count").over(rank_window) - col("count")
    ranks = (
        daily.groupBy("activity_date", "call_count")
        .count()
        .withColumn("day_rank", num_ranked_higher + 1)
    )
    ranked = lookup_join(
        daily.join(user_counts, group_keys, "left"),
        ranks,
        ["activity_date", "call_count"],
    )
    return ranked.select(
        *daily.columns, coalesce_zero("reached").alias("user_count"), "day_rank"
    )


def summarize_deployments(history: History) -> DataFrame:
    """Return each created contract with its first deployment, the deployment's payer, and call statistics."""
    order_cols = (*PLACES["outputs"], "tx_id")
    creations = history.stored_typed("outputs", "contract_created").filter(
        all_not_null("contract_id")
    )
    deployments = measure(
        min_row_by(
            creations.select("contract_id", *order_cols, "block_time"),
            ["contract_id"],
            order_cols,
        )
    )
    deployment_inputs = lookup_join(
        history.stored("inputs"), deployments, ["tx_id"], "left_semi"
    )
    deployers = deployment_inputs.groupBy("tx_id").agg(payer().alias("deployer"))
    call_stats = (
        history.typed("receipts", "call", "to_contract_id", "block_height")
        .groupBy(col("to_contract_id").alias("contract_id"))
        .agg(
            *alias_columns(
                calls=count("*"),
                first_call=F.min("block_height"),
                last_call=F.max("block_height"),
            )
        )
    )
    columns = alias_columns(
        deployed_height="block_height",
        deployed_at="block_time",
        deployer="deployer",
        call_count=coalesce_zero("calls"),
        first_call_height="first_call",
        last_call_height="last_call",
        blocks_to_first_call=col("first_call") - col("block_height"),
    )
    enriched = lookup_join(deployments.rows, deployers, ["tx_id"], "left").join(
        call_stats, "contract_id", "left"
    )
    return enriched.select("contract_id", "tx_id", *columns)


def count_failures_by_reason(history: History) -> DataFrame:
    """Count panics and reverts per contract and reason code.

    Each row includes its share of the contract's failures and the gas used by the affected transactions.
    """
    group_keys = ("contract_id", "failure_type", "reason_code")
    reason_code = map_values_by_lookup(
        "type", {"panic": col("panic_reason"), "revert": unsigned("ra")}
    )
    failures_per_tx = (
        history.typed(
            "receipts",
            FAILURE_RECEIPT_TYPES,
            "type",
            "contract_id",
            "panic_reason",
            "ra",
            "block_height",
        )
        .withColumns({"failure_type": col("type"), "reason_code": reason_code})
        .filter(all_not_null("contract_id", "reason_code"))
        .groupBy(*group_keys, "tx_id")
        .agg(*alias_columns(failures=count("*"), height=F.max("block_height")))
    )
    results_by_tx = history.typed("receipts", "script_result", "gas_used").groupBy(
        "tx_id"
    )
    reason_stats = checkpoint(
        lookup_join(
            failures_per_tx,
            results_by_tx.agg(F.sum(unsigned("gas_used")).alias("gas")),
            ["tx_id"],
            "left",
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                failure_count=F.sum("failures"),
                last_height=F.max("height"),
                wasted_gas=total("gas"),
            )
        )
    )
    totals = reason_stats.groupBy("contract_id").agg(
        F.sum("failure_count").alias("all_failures")
    )
    return lookup_join(reason_stats, totals, ["contract_id"]).select(
        *group_keys,
        "failure_count",
        expr("failure_count / all_failures").alias("share"),
        "last_height",
        "wasted_gas",
    )


def compute_pagerank(
    history: History, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each contract's PageRank `score` in the contract call graph, excluding self-calls."""
    calls = history.typed("receipts", "call", "from_contract_id", "to_contract_id")
    src = col("from_contract_id")
    dst = col("to_contract_id")
    cross_contract_calls = calls.filter(
        (src != dst) & (src != ZERO_ID_HEX) & (dst != ZERO_ID_HEX)
    )
    edges = cross_contract_calls.groupBy(*alias_columns(src=src, dst=dst)).agg(
        count("*").alias("weight")
    )
    return page_rank(edges, iterations, damping).toDF(
        "contract_id", "score", "caller_count", "callee_count"
    )


def summarize_bytecode_uploads(history: History) -> DataFrame:
    """Report the sections received, first missing section and completion height of each multipart bytecode upload."""
    root_col = "bytecode_root"
    index = col("subsection_index")
    expected = col("expected_sections")
    section_cols = (root_col, "subsection_index", "subsections_number")
    uploads = history.typed(
        "transactions", "upload", *section_cols, "status", "block_height"
    )
    sections = checkpoint(
        uploads.filter(all_not_null(*section_cols) & (col("status") == "success"))
        .groupBy(root_col, index)
        .agg(
            *alias_columns(
                declared=F.max("subsections_number"),
                uploads=count("*"),
                height=F.min("block_height"),
            )
        )
    )
    totals = sections.groupBy(root_col).agg(
        *alias_columns(
            expected_sections=F.max("declared"), upload_count=F.sum("uploads")
        )
    )
    successor_flags = sections.select(
        root_col,
        (index.cast("long") - 1).alias("subsection_index"),
        lit(True).alias("followed"),
    )
    enriched = lookup_join(
        sections.join(successor_flags, [root_col, "subsection_index"], "left"),
        totals,
        [root_col],
    )

    in_range = (index >= 0) & (index < expected)
    first_gap = when(
        bool_or(index == 0), F.min(when(in_range & isnull("followed"), index + 1))
    ).otherwise(0)
    first_missing = when(first_gap < expected, first_gap)
    aggregates = alias_columns(
        received_sections=count_if(in_range),
        first_missing=first_missing,
        complete=first_missing.isNull(),
        completed_height=when(
            first_missing.isNull(), F.max(when(in_range, col("height")))
        ),
    )
    return enriched.groupBy(root_col, expected, "upload_count").agg(*aggregates)
