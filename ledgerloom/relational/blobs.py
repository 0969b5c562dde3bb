"""Blobs: uploaded bytecode identified by its SHA-256 hash. A predicate may be a blob itself or load one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from ledgerloom.functions.binary import from_hex, to_hex
from ledgerloom.functions.columns import alias_columns, record
from ledgerloom.operators import unnest
from ledgerloom.operators.joins import lookup_join
from ledgerloom.relational.rows import to_history_rows
from ledgerloom.vocabulary import ID_BYTES

# Size of a loader's instructions, which are followed by the id of the blob to run and then any configuration.
LOADER_BYTES = 48


def blob_uploads(blocks: DataFrame) -> DataFrame:
    """Return one row per successful blob transaction that has a witness whose hash matches its `blob_id`."""
    transactions_df = unnest.transactions(
        blocks, "type", "result", "blob_id", "witnesses"
    )
    has_matching_witness = exists(
        "witnesses", lambda witness: _content_id(witness) == col("blob_id")
    )
    uploads_df = transactions_df.filter("type = 'blob' AND result = 'Success'").filter(
        has_matching_witness
    )
    return to_history_rows(uploads_df, "block_height", "tx_index", "tx_id", "blob_id")


def code_ids(bytecode: str) -> list[Column]:
    """Return a predicate's candidate blob ids: its own `code_hash` and the `loader_id` read at the loader offset."""
    id_bytes = substring(from_hex(bytecode), LOADER_BYTES + 1, ID_BYTES)
    loader_id = when(octet_length(id_bytes) == ID_BYTES, id_bytes)
    return alias_columns(
        code_hash=to_hex(_content_id(from_hex(bytecode))), loader_id=to_hex(loader_id)
    )


def link_blobs(predicates: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join predicates to their blob's earliest upload on the `code_ids` columns.

    Adds `blob_id`, `link`, `upload_tx_id` and `upload_height`. `link` is `code` if the predicate is itself the blob,
    and `loader` if it loads it. All four are null if no upload matches. The upload may come after the predicate's
    first use.
    """
    first_upload = F.min(struct("block_height", "tx_index", "tx_id"))
    earliest_df = uploads.groupBy("blob_id").agg(
        *alias_columns(
            upload_tx_id=first_upload["tx_id"],
            upload_height=first_upload["block_height"],
        )
    )
    joined_df = predicates
    for link_type, join_key in (("code", "code_hash"), ("loader", "loader_id")):
        blob_struct = record(
            blob_id="blob_id",
            link=lit(link_type),
            upload_tx_id="upload_tx_id",
            upload_height="upload_height",
        )
        joined_df = lookup_join(
            joined_df,
            earliest_df.select(
                *alias_columns(**{join_key: "blob_id", link_type: blob_struct})
            ),
            [join_key],
            "left",
        )
    return joined_df.withColumn("found", coalesce("code", "loader")).select(
        *predicates.columns, "found.*"
    )


def _content_id(content: Column) -> Column:
    return unhex(sha2(content, 256))
