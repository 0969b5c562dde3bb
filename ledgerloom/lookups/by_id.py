"""Batch lookups by transaction id or blob id. For a single lookup, see `TransactionStore.fetch`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.functions.columns import alias_columns
from ledgerloom.functions.cursors import cursor
from ledgerloom.operators.grouping import union_all, union_with_label
from ledgerloom.plans.broadcast import measure
from ledgerloom.relational.by_transaction import TransactionStore
from ledgerloom.sources.history import PLACES

_LOOKUP_KEY = ["field_name", "field_value"]


def resolve_lookups(lookups: DataFrame, store: TransactionStore) -> DataFrame:
    """Return the rows matching each distinct `field_name` (tx_id or blob_id) and `field_value` in `lookups`.

    The result has one row per matching transaction and per child row, identified by `entity` and `row_index`, with
    its own `tx_id`, `type`, `cursor`, `amount` and `block_time`. An id that matches no transaction produces a single
    row with the entity `none`.
    """
    requests = measure(lookups.select(*_LOOKUP_KEY).distinct())
    by_tx_id, by_blob_id = (
        requests.rows.filter(col("field_name") == field).withColumn(
            field, col("field_value")
        )
        for field in ("tx_id", "blob_id")
    )
    blob_txs = store.carriers(measure(by_blob_id.select("blob_id")))
    blob_tx_keys = blob_txs.select(
        *alias_columns(field_name=lit("blob_id"), field_value="blob_id"), "tx_id"
    )
    tx_keys = measure(by_tx_id.unionByName(blob_tx_keys))

    fetched = store.fetch(tx_keys.rows)
    # Join each table separately to preserve the bucketing of the fetched rows.
    matches = {
        entity: _summarize_rows(entity, df).join(tx_keys.join_side(), "tx_id")
        for entity, df in fetched.items()
    }
    matched_keys = tx_keys.rows.join(fetched["transactions"], "tx_id", "left_semi")
    placeholder_cols = {
        "tx_id": col("field_value"),
        "entity": lit("none"),
        "row_index": lit(0),
    }
    unmatched = requests.rows.join(matched_keys, _LOOKUP_KEY, "left_anti").withColumns(
        placeholder_cols
    )
    return union_all([unmatched, union_with_label(matches, "entity")])


def _summarize_rows(entity: str, df: DataFrame) -> DataFrame:
    is_child = entity != "transactions"
    columns = alias_columns(
        row_index=PLACES[entity][-1] if is_child else lit(0),
        type="type",
        cursor=cursor(*PLACES[entity]),
        amount="amount" if is_child else lit(None).cast("long"),
    )
    return df.select("tx_id", *columns, "block_time")
