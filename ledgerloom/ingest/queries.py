"""JSON ingest and export jobs that read from a data directory and write to the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    flatten,
    from_json,
    get_json_object,
    json_object_keys,
    octet_length,
    size,
    sort_array,
    transform,
)

from ledgerloom.functions.binary import hex_encode_binary_columns
from ledgerloom.functions.columns import (
    array_join_or_empty,
    alias_columns,
    map_values_by_lookup,
)
from ledgerloom.ingest import documents
from ledgerloom.ingest.encode import (
    encode_outputs,
    encode_receipts,
    write_output_records,
)
from ledgerloom.ingest.forms import encode_json_lines, write_json_lines
from ledgerloom.ingest.landing import RecordStore
from ledgerloom.ingest.shapes import CONSENSUS_SPEC, OUTPUT_SPEC
from ledgerloom.operators import unnest
from ledgerloom.operators.grouping import union_all
from ledgerloom.plans.lineage import checkpoint, scratch_folder
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.feed import read_blocks
from ledgerloom.sources.history import PLACES, TRANSACTION_CHILD_TABLES, History
from ledgerloom.sources.tables import JSON_RECEIPTS, JSON_RECORDS, Table

_CHILD_TYPES_SCHEMA = ", ".join(
    f"{name} ARRAY<STRUCT<type STRING>>" for name in TRANSACTION_CHILD_TABLES
)


def json_header_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw block headers and return their validation results, main fields and rescued keys."""
    return _ingest_entity(spark, data_dir, "header").select(
        "record_id",
        "valid",
        "id",
        "prevRoot",
        "height",
        "daHeight",
        col("time").alias("blockTime"),
        "transactionsCount",
        "version",
        array_join(sort_array(json_object_keys("rescuedData")), ",").alias(
            "rescuedKeys"
        ),
        "sourceFilePath",
        "ingestedAt",
    )


def json_transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw transactions and return their validation results and fields."""
    return _ingest_entity(spark, data_dir, "transaction")


def json_input_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw inputs and return their validation results and fields."""
    return _ingest_entity(spark, data_dir, "input")


def json_receipt_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed receipts and consensus records; show each one's verdict and fields."""
    entities = ("receipt", "consensus")
    receipts_df, consensus_df = run_in_parallel(
        spark,
        lambda entity: _ingest_entity(spark, data_dir, entity, JSON_RECEIPTS),
        entities,
    )
    consensus_tag = map_values_by_lookup(
        "type", {variant.name: tag for tag, variant in CONSENSUS_SPEC.variants.items()}
    )
    flattened_df = receipts_df.select("*", "cause.*", "outcome.*").drop(
        "cause", "outcome"
    )
    return union_all([flattened_df, consensus_df.withColumn("type", consensus_tag)])


def json_transaction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed's full transactions as JSON Lines with round-trip validation and return each payload."""
    encoded_df = checkpoint(
        encode_json_lines(
            documents.transactions(read_blocks(spark, data_dir)),
            documents.TRANSACTION_CODEC,
        )
    )
    write_json_lines(
        encoded_df,
        documents.TRANSACTION_CODEC,
        scratch_folder(spark, "transaction-records"),
    )
    type_by_tag = {tag: variant.name for tag, variant in OUTPUT_SPEC.variants.items()}
    columns = alias_columns(
        tx_id="decoded.id",
        payload="payload",
        inputs_json=get_json_object("payload", "$.inputs"),
        output_types=array_join_or_empty(
            transform(
                "decoded.outputs.type",
                lambda tag: map_values_by_lookup(tag, type_by_tag),
            )
        ),
        receipt_types=array_join_or_empty("decoded.receipts.type"),
    )
    decoded_df = encoded_df.withColumn(
        "decoded", from_json("payload", f"id STRING, {_CHILD_TYPES_SCHEMA}")
    )
    return decoded_df.select(*PLACES["transactions"], *columns)


def json_output_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored outputs as JSON Lines and return each payload and its size."""
    columns = (
        "type",
        "amount",
        "asset_id",
        "to_address",
        "input_index",
        "state_root",
        "contract_id",
    )
    encoded_df = checkpoint(
        encode_outputs(History.read(spark, data_dir).rows("outputs", *columns))
    )
    write_output_records(encoded_df, scratch_folder(spark, "output-records"))
    return encoded_df.select(
        "tx_id", "output_index", "payload", octet_length("payload").alias("size_bytes")
    )


def json_receipt_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's receipts as the tagged JSON records published to subscribers."""
    return encode_receipts(unnest.receipts(read_blocks(spark, data_dir))).select(
        *PLACES["receipts"], "payload"
    )


def summarize_envelopes(envelopes_df: DataFrame) -> DataFrame:
    """Extract the height, block JSON, transaction IDs, event kinds and child record counts from each envelope `payload`."""
    schema = f"block STRING, transactions ARRAY<STRUCT<id STRING, {_CHILD_TYPES_SCHEMA}>>, events ARRAY<STRUCT<kind STRING>>"
    counts = {
        f"{name[:-1]}_count": size(flatten(f"transactions.{name}"))
        for name in TRANSACTION_CHILD_TABLES
    }
    columns = alias_columns(
        height=get_json_object("block", "$.height").cast("long"),
        block_json="block",
        tx_ids=array_join_or_empty("transactions.id"),
        event_kinds=array_join_or_empty("events.kind"),
        **{name: count.cast("long") for name, count in counts.items()},
    )
    return (
        envelopes_df.select(from_json("payload", schema).alias("envelope"))
        .select("envelope.*")
        .select(*columns)
    )


def format_validation_results(store: RecordStore) -> DataFrame:
    """Return the validation result and fields of each ingested record, with binary columns hex-encoded."""
    return hex_encode_binary_columns(store.verdicts().drop("source_file", "landed_at"))


def _ingest_entity(
    spark: SparkSession, data_dir: str, entity: str, source_table: Table = JSON_RECORDS
) -> DataFrame:
    store = RecordStore(spark, scratch_folder(spark, f"json-{entity}"), entity)
    store.ingest(source_table.read(spark, data_dir))
    return format_validation_results(store)
