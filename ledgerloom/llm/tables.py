"""Corpus table definitions and helpers for deduplicating and filtering by id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, struct, to_json

from ledgerloom.plans.broadcast import measure
from ledgerloom.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    ("doc_id",),
)
EMBEDDINGS = Table(
    "embeddings", "vec_id BIGINT, embedding ARRAY<FLOAT>, label BIGINT", ("vec_id",)
)
LABELS = Table("labels", "doc_id BIGINT, quality BIGINT, toxic BIGINT", ("doc_id",))
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING", ("page_id",))


def deduplicate_by_id(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `order_by` values for each key.

    Ties go to the row with the greatest JSON representation, so the result never depends on input order.
    Duplicates are detected from the key column alone, so full rows are not shuffled if the keys are unique.
    """
    non_null_df = df.filter(isnotnull(key))
    duplicate_keys = measure(
        non_null_df.groupBy(key).count().filter("count > 1").select(key)
    )
    if not duplicate_keys.row_count:
        return non_null_df
    duplicates_df = non_null_df.join(duplicate_keys.join_side(), key, "left_semi")
    row_struct = struct("*")
    deduplicated_df = (
        duplicates_df.groupBy(key)
        .agg(max_by(row_struct, struct(*order_by, to_json(row_struct))).alias("row"))
        .select("row.*")
    )
    return deduplicated_df.unionByName(
        non_null_df.join(duplicate_keys.join_side(), key, "left_anti")
    )


def exclude_doc_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids_df`, with their columns unchanged."""
    excluded_df = measure(ids_df.select(col("doc_id").alias("unwanted_id"))).join_side()
    return docs.join(
        excluded_df, docs["doc_id"] == excluded_df["unwanted_id"], "left_anti"
    )
