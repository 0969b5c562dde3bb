"""Repair history tables that were loaded without constraints so that they conform to the schema."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from ledgerloom.functions.binary import from_hex, to_hex
from ledgerloom.functions.integers import bit_mask
from ledgerloom.operators.grouping import deduplicate_by_key, union_with_label
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import SizedDataFrame, measure
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.quality.values import ENUM_DOMAINS, normalize_enum
from ledgerloom.session import defaults
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.history import (
    TABLES,
    TRANSACTION_CHILD_TABLES,
    History,
    hex_size,
)
from ledgerloom.sources.tables import HEX_COMPRESSION, save_tables

VALID_OUTCOMES = ("repaired", "sound")

# Let each task keep one file open per outcome partition, which avoids sorting by outcome.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def repair_history(history: History, output_dir: str) -> DataFrame:
    """Write repaired tables to a new data directory, with rejected rows stored unchanged in `TABLE_quarantine`.

    Enum and hex values are normalized. A row's `outcome` is the first match among `missing`, `bad_name`,
    `bad_hex`, `orphan`, `repaired` and `sound`; only the last two are valid. Parent tables are repaired first,
    so quarantine cascades to child rows. Returns the `row_count` per table, height and outcome, after
    reconciling the written row counts with the deduplicated source.
    """
    spark = history.stored("blocks").sparkSession
    fs = FileSystemClient(spark)

    def repair_table(table: str, **parent_lookups: SizedDataFrame) -> DataFrame:
        source_df = history.stored(table)
        target = TABLES[table]
        # A single shuffle co-locates duplicates and partitions child rows for the join with their transactions.
        partitioned_df = source_df.repartition(target.key[0])
        classified_df = _classify_rows(
            table, deduplicate_by_key(partitioned_df, target.key), parent_lookups
        ).select(*source_df.columns, "outcome")
        with fs.temporary_folder(output_dir, "_draft") as staging_dir:
            classified_df.write.options(**HEX_COMPRESSION).parquet(
                f"{staging_dir}/rows", partitionBy="outcome"
            )
            staged_df = spark.read.schema(classified_df.schema).parquet(
                f"{staging_dir}/rows"
            )
            outcome_counts = checkpoint(
                staged_df.groupBy("block_height", "outcome").agg(
                    count("*").alias("row_count")
                )
            )
            repaired_df = (
                staged_df.filter("outcome = 'repaired'")
                .withColumns(_repaired_columns(table, source_df))
                .drop("outcome")
            )
            rejected_df = staged_df.filter(~col("outcome").isin(*VALID_OUTCOMES))
            saved_tables = save_tables(
                output_dir,
                **{
                    f"{target.name}.parquet": repaired_df,
                    f"{table}_quarantine": rejected_df,
                },
            )
            # Clean rows need no changes, so add their staged files to the table without rewriting them.
            clean_dir = f"{staging_dir}/rows/outcome=sound"
            table_dir = target.path(output_dir)
            run_in_parallel(
                spark,
                lambda name: fs.put(f"{clean_dir}/{name}", f"{table_dir}/{name}"),
                fs.names(clean_dir, "part-*"),
            )
        written_count = (
            read_valid_rows(table).count() + saved_tables[f"{table}_quarantine"].count()
        )
        if written_count != (
            expected_count := target.once(partitioned_df, "block_height").count()
        ):
            raise RuntimeError(
                f"{written_count} rows of {table} were written, but the source has {expected_count}"
            )
        return outcome_counts

    def read_valid_rows(table: str) -> DataFrame:
        return spark.read.schema(history.stored(table).schema).parquet(
            TABLES[table].path(output_dir)
        )

    block_child_tables = ("transactions", "messages")
    with defaults(spark, _CONCURRENT_WRITER_SETTINGS):
        block_counts = repair_table("blocks")
        height_bitmap = _build_height_bitmap(read_valid_rows("blocks"))
        tx_counts, message_counts = run_in_parallel(
            spark,
            lambda table: repair_table(table, block_height=height_bitmap),
            block_child_tables,
        )
        tx_ids = measure(
            read_valid_rows("transactions").select(
                "tx_id", lit(True).alias("has_tx_id")
            )
        )
        child_counts = run_in_parallel(
            spark,
            lambda table: repair_table(table, block_height=height_bitmap, tx_id=tx_ids),
            TRANSACTION_CHILD_TABLES,
        )

    counts_by_table = zip(
        ("blocks", *block_child_tables, *TRANSACTION_CHILD_TABLES),
        (block_counts, tx_counts, message_counts, *child_counts),
    )
    return union_with_label(dict(counts_by_table), "table_name")


def _bitmap_word_index() -> Column:
    return shiftright("block_height", 6).alias("_word")


def _build_height_bitmap(blocks: DataFrame) -> SizedDataFrame:
    """Pack block heights into a bitmap, 64 per row, so that they can be broadcast even for a long chain."""
    return measure(
        blocks.groupBy(_bitmap_word_index()).agg(
            bit_or(bit_mask("block_height")).alias("_heights")
        )
    )


def _normalized_enum_columns(table: str) -> dict[str, Column]:
    return {
        column: normalize_enum(table, column)
        for enum_table, column in ENUM_DOMAINS
        if enum_table == table
    }


def _normalized_hex_columns(df: DataFrame) -> dict[str, Column]:
    """Return each hex column in canonical form, or null if invalid. `tx_id` is a join key, so it is never rewritten."""
    normalized = {
        name: to_hex(from_hex(name, hex_size(name)))
        for name in df.columns
        if hex_size(name)
    }
    if "tx_id" in normalized:
        normalized["tx_id"] = when(normalized["tx_id"] == col("tx_id"), col("tx_id"))
    return normalized


def _repaired_columns(table: str, df: DataFrame) -> dict[str, Column]:
    return _normalized_enum_columns(table) | _normalized_hex_columns(df)


def _required_columns(table: str, df: DataFrame) -> list[str]:
    if table in ("blocks", "messages"):
        return df.drop("consensus_signature").columns
    return ["status"] if table == "transactions" else []


def _classify_rows(
    table: str, df: DataFrame, parent_lookups: dict[str, SizedDataFrame]
) -> DataFrame:
    def flag_unrepairable(normalized: dict[str, Column]) -> list[Column]:
        return [isnotnull(name) & value.isNull() for name, value in normalized.items()]

    checks = {
        "missing": [isnull(name) for name in _required_columns(table, df)],
        "bad_name": flag_unrepairable(_normalized_enum_columns(table)),
        "bad_hex": flag_unrepairable(_normalized_hex_columns(df)),
        "orphan": [isnull(f"has_{key}") for key in parent_lookups],
        "repaired": [
            col(name) != value for name, value in _repaired_columns(table, df).items()
        ],
    }
    outcomes = [
        when(reduce(or_, conditions, lit(False)), outcome)
        for outcome, conditions in checks.items()
    ]
    joined_df = df
    if "tx_id" in parent_lookups:
        joined_df = joined_df.join(parent_lookups["tx_id"].join_side(), "tx_id", "left")
    if "block_height" in parent_lookups:
        joined_df = lookup_join(
            joined_df.select("*", _bitmap_word_index()),
            parent_lookups["block_height"],
            ["_word"],
            "left",
        )
        has_block = col("_heights").bitwiseAND(bit_mask("block_height")) != 0
        joined_df = joined_df.withColumn("has_block_height", when(has_block, True))
    return joined_df.select(
        *df.columns, coalesce(*outcomes, lit("sound")).alias("outcome")
    )
