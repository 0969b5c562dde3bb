"""Entry points that run the analytics on a data directory. Models and sketches are saved in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.analytics import (
    assets,
    chain,
    coins,
    contracts,
    funds,
    models,
    segments,
    sketches,
    traces,
)
from ledgerloom.analytics.fees import reconcile_fees
from ledgerloom.analytics.states import build_state_versions
from ledgerloom.analytics.transfers import extract_transfers
from ledgerloom.plans.lineage import checkpoint, scratch_folder
from ledgerloom.relational.by_transaction import TransactionStore
from ledgerloom.sources.history import History
from ledgerloom.sources.tables import save_tables


def coin_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin with its spending input and lifetime."""
    return coins.compute_coin_lifetimes(History.read(spark, data_dir))


def address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spendable balance per address and asset."""
    return coins.compute_balances(History.read(spark, data_dir))


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest holders of each asset and their share of total holdings."""
    return coins.get_top_holders(History.read(spark, data_dir))


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily amounts received and spent and the closing balance per address and asset."""
    return coins.compute_daily_balances(History.read(spark, data_dir))


def asset_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's net supply by block."""
    return assets.compute_token_supply(History.read(spark, data_dir))


def contract_asset_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset inflows and outflows per contract."""
    return assets.compute_contract_flows(History.read(spark, data_dir))


def bridge_flows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bridge deposits and withdrawals with the cumulative net amount."""
    return assets.compute_bridge_flows(History.read(spark, data_dir))


def asset_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin payments, contract transfers, bridge deposits and withdrawals with their senders and recipients."""
    return extract_transfers(History.read(spark, data_dir))


def fee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history bucketed by transaction, compute fees, and reconcile each block's fees against its mint."""
    store = TransactionStore(spark, scratch_folder(spark, "by-transaction"))
    store.write(History.read(spark, data_dir))
    return reconcile_fees(store)


def contract_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's state versions and whether each one spent the previous version."""
    return build_state_versions(History.read(spark, data_dir))


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of co-spending addresses, which likely share an owner."""
    return funds.cluster_spending_addresses(History.read(spark, data_dir))


def deposit_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest upstream bridge deposit for each transaction reached by bridged funds."""
    return funds.find_nearest_deposits(History.read(spark, data_dir))


def address_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each address to one of five behavioural segments."""
    return segments.segment_addresses(History.read(spark, data_dir))


def chain_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily chain-wide totals of blocks, transactions, users, gas and fees."""
    return chain.compute_daily_activity(History.read(spark, data_dir))


def producer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily block interval and propagation delay statistics per producer."""
    return chain.compute_producer_stats(History.read(spark, data_dir))


def contract_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily call, transaction, user and failure counts per contract."""
    return contracts.compute_daily_calls(History.read(spark, data_dir))


def contract_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deployed contracts with their deployer and first call."""
    return contracts.summarize_deployments(History.read(spark, data_dir))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panic and revert counts and wasted gas by contract and reason."""
    return contracts.count_failures_by_reason(History.read(spark, data_dir))


def contract_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's PageRank score in the contract call graph."""
    return contracts.compute_pagerank(History.read(spark, data_dir))


def upload_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and completion height of each multipart bytecode upload."""
    return contracts.summarize_bytecode_uploads(History.read(spark, data_dir))


def call_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract call in its transaction's call tree, with re-entrant calls flagged."""
    return traces.build_call_frames(History.read(spark, data_dir))


def failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the failure model, then reload it and score the test set."""
    train_df, test_df = _train_test_split(
        models.build_failure_examples(History.read(spark, data_dir))
    )
    if train_df.isEmpty():
        return test_df.select("tx_id", "failed", lit(0.5).alias("score"))
    path = scratch_folder(spark, "failure-model")
    models.train_failure_model(train_df, path)
    return models.score_failures(test_df, path).select("tx_id", "failed", "score")


def gas_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the gas model, then reload it and predict gas usage for the test set."""
    train_df, test_df = _train_test_split(
        models.build_gas_examples(History.read(spark, data_dir))
    )
    if train_df.isEmpty():
        return test_df.select("tx_id", "gas_used", lit(1.0).alias("predicted_gas"))
    path = scratch_folder(spark, "gas-model")
    models.train_gas_model(train_df, path)
    return models.predict_gas(test_df, path).select(
        "tx_id", "gas_used", "predicted_gas"
    )


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily address sketches and use them to estimate daily, weekly and all-time distinct counts."""
    daily = sketches.build_daily_address_sketches(History.read(spark, data_dir))
    return sketches.active_addresses(
        save_tables(scratch_folder(spark, "sketches"), addresses=daily)["addresses"]
    )


def approx_gas_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case gas usage per called contract."""
    return sketches.estimate_gas_quantiles(History.read(spark, data_dir))


def approx_hot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract events that each account for at least 1% of all logs."""
    return sketches.find_frequent_events(History.read(spark, data_dir))


def _train_test_split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    examples = checkpoint(examples)
    return examples.filter(~models.held_out()), examples.filter(models.held_out())
