"""Predicates: programs that unlock an input in place of a signature, each identified by its address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    nullif,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.binary import from_hex
from ledgerloom.functions.columns import (
    alias_columns,
    collect_true_names,
    coalesce_zero,
)
from ledgerloom.functions.cursors import cursor
from ledgerloom.operators import unnest
from ledgerloom.operators.grouping import min_row_by, union_all, union_with_label
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.running import add_row_numbers
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.relational.blobs import blob_uploads, code_ids, link_blobs
from ledgerloom.relational.rows import position_columns, to_history_rows
from ledgerloom.sources.history import PLACES
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import conform_to_schema, empty_dataframe, save_tables
from ledgerloom.vocabulary import BASE_ASSET_HEX

PREDICATES_SCHEMA = """
    predicate_id BIGINT, predicate_address STRING, first_height BIGINT, block_time TIMESTAMP, code_hash STRING,
    loader_id STRING, blob_id STRING, created_at TIMESTAMP"""
_USE_SCHEMA = """
    block_height BIGINT, tx_index INT, input_index INT, tx_id STRING, cursor STRING, asset_id STRING, bytecode STRING,
    imported BOOLEAN, block_time TIMESTAMP, created_at TIMESTAMP"""
LINKS_SCHEMA = f"predicate_id BIGINT, {_USE_SCHEMA}"
QUARANTINE_SCHEMA = f"predicate_address STRING, {_USE_SCHEMA}, reason STRING"

_USE_SORT_COLUMNS = (*PLACES["inputs"], "tx_id")
_NUMBERING_BUCKETS = 4096


def predicate_uses(blocks: DataFrame) -> DataFrame:
    """Return one row per input unlocked by a predicate. The address is the coin owner or message recipient."""
    return to_history_rows(
        unnest.inputs(blocks).filter(octet_length("predicate") > 0),
        *position_columns("inputs"),
        *alias_columns(
            predicate_address=coalesce("owner", "recipient"),
            asset_id=unnest.spent_asset_id(col("type"), col("asset_id")),
            bytecode="predicate",
        ),
    )


def extract_stored_uses(inputs: DataFrame) -> DataFrame:
    """Filter relational input rows to those unlocked by a predicate and add the `predicate_uses` columns."""
    derived_cols = {
        "predicate_address": coalesce("owner_id", "recipient_address"),
        "asset_id": when(col("type") == "message", BASE_ASSET_HEX).otherwise(
            col("asset_id")
        ),
        "bytecode": col("predicate"),
    }
    return inputs.filter(~col("predicate").isin("", "0x")).withColumns(derived_cols)


def extract_imported_uses(inputs: DataFrame) -> DataFrame:
    """Apply `extract_stored_uses` to imported inputs, first normalizing message variant types to `message`."""
    normalized_type = when(col("type").startswith("message"), "message").otherwise(
        col("type")
    )
    return extract_stored_uses(
        inputs.withColumns(
            {"type": normalized_type, "cursor": cursor(*PLACES["inputs"])}
        )
    )


def validate_uses(uses: DataFrame, imported: bool) -> DataFrame:
    """Add load metadata to the uses and set `reason` on rows missing a value that the link table requires."""
    errors = collect_true_names(
        {
            f"no {name}": isnull(name)
            for name in ("tx_id", "predicate_address", "asset_id")
        }
    )
    reason = nullif(array_join(errors, ", "), lit(""))
    annotated_df = uses.withColumns(
        {"imported": lit(imported), "created_at": current_timestamp(), "reason": reason}
    )
    return conform_to_schema(annotated_df, QUARANTINE_SCHEMA)


def _get_first_uses(uses: DataFrame) -> DataFrame:
    """Return the first use of each address. Bytecode is hashed before aggregating, so it is never shuffled."""
    length = octet_length(from_hex("bytecode")).alias("bytecode_length")
    hashed_df = uses.select(
        "predicate_address",
        *_USE_SORT_COLUMNS,
        "block_time",
        length,
        *code_ids("bytecode"),
    )
    first_uses_df = min_row_by(
        hashed_df.dropna(subset="predicate_address"),
        ["predicate_address"],
        _USE_SORT_COLUMNS,
    )
    return first_uses_df.withColumnRenamed("block_height", "first_height").drop(
        *_USE_SORT_COLUMNS
    )


def find_new_predicates(uses: DataFrame, existing: DataFrame) -> DataFrame:
    """Return predicates not in `existing`, with sequential ids after its highest id and no blob link yet."""
    new_df = checkpoint(
        _get_first_uses(uses)
        .drop("bytecode_length")
        .join(existing, "predicate_address", "left_anti")
    )
    # Ids can be assigned in any order, so bucket by hash for an even distribution.
    bucket = pmod(xxhash64("predicate_address"), lit(_NUMBERING_BUCKETS))
    next_id = existing.agg(coalesce_zero(F.max("predicate_id"))).first()[0] + 1
    numbered_df = add_row_numbers(
        new_df, "number", order=[bucket, "predicate_address"], bucket=bucket
    )
    generated_cols = alias_columns(
        predicate_id=col("number") + next_id, created_at=current_timestamp()
    )
    return numbered_df.select(*generated_cols, *new_df.columns)


def find_changed_predicates(
    uses: DataFrame, existing: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Return the predicate rows to upsert into `existing`, preserving its `predicate_id` and `created_at` values.

    These are new addresses, addresses now seen at a lower block height than before, and unlinked predicates whose
    blob is found in `uploads`.
    """
    lookup_df = existing.select(
        "predicate_address",
        "predicate_id",
        "created_at",
        *alias_columns(known_height="first_height"),
    )
    earlier_df = (
        _get_first_uses(uses)
        .join(lookup_df, "predicate_address")
        .filter("first_height < known_height")
    )
    unlinked_df = (
        existing.filter("blob_id IS NULL")
        .drop("blob_id")
        .join(earlier_df, "predicate_address", "left_anti")
    )
    candidates = {
        "new": find_new_predicates(uses, existing),
        "earlier": earlier_df,
        "unlinked": unlinked_df,
    }
    return link_blobs(union_with_label(candidates, "kind"), uploads).filter(
        "kind != 'unlinked' OR blob_id IS NOT NULL"
    )


def link_uses(uses: DataFrame, predicates: DataFrame) -> DataFrame:
    """Build link table rows by replacing each use's `predicate_address` with its `predicate_id`."""
    lookup_df = predicates.select("predicate_address", "predicate_id")
    return lookup_join(uses, lookup_df, ["predicate_address"], "left").drop(
        "predicate_address"
    )


def write_predicate_tables(blocks: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the blocks' `predicates` and `predicate_transactions` as new tables in `folder`, and return them."""
    uses_df = checkpoint(predicate_uses(blocks))
    predicates_df = link_blobs(
        find_new_predicates(
            uses_df, empty_dataframe(blocks.sparkSession, PREDICATES_SCHEMA)
        ),
        blob_uploads(blocks),
    )
    tables = save_tables(
        folder, predicates=conform_to_schema(predicates_df, PREDICATES_SCHEMA)
    )
    return tables | save_tables(
        folder, predicate_transactions=link_uses(uses_df, tables["predicates"])
    )


class PredicateRegistry:
    """A table with one row per predicate address, holding its first use and its use count.

    Incrementing counts is not idempotent, so the individual uses are stored as well. This makes merges
    idempotent and order-independent, and a failed merge can be recovered by retrying it.
    """

    _USE = "block_height BIGINT, tx_index INT, input_index INT, tx_id STRING"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        use_key = ("predicate_address", *_USE_SORT_COLUMNS)
        self._uses = KeyedTable(
            spark, f"{folder}/uses", f"predicate_address STRING, {self._USE}", use_key
        )
        self._register = KeyedTable(
            spark,
            f"{folder}/register",
            f"""predicate_address STRING, first_use STRUCT<{self._USE}, block_time TIMESTAMP, bytecode STRING>,
            use_count BIGINT, last_height BIGINT, inserted BOOLEAN""",
            ("predicate_address",),
        )

    def read(self) -> DataFrame:
        """Read the registry. `inserted` is true for addresses that were not part of any initial load."""
        first_use_cols = alias_columns(
            first_height="first_use.block_height",
            first_tx_id="first_use.tx_id",
            block_time="first_use.block_time",
            bytecode="first_use.bytecode",
        )
        return self._register.read().select(
            "predicate_address", *first_use_cols, "use_count", "last_height", "inserted"
        )

    def merge(self, inputs: DataFrame, *, initial: bool = False) -> None:
        """Upsert the predicate uses in relational input rows. Set `initial` when loading the existing history."""
        uses_df = extract_stored_uses(inputs).dropna(subset="predicate_address")
        self._uses.merge(uses_df.select(self._uses.key))

        first_uses_df = uses_df.groupBy("predicate_address").agg(
            *alias_columns(
                first_use=F.min(struct(*_USE_SORT_COLUMNS, "block_time", "bytecode")),
                inserted=lit(not initial),
            )
        )
        affected_predicates = measure(first_uses_df, "predicate_address")
        counts_df = (
            self._uses.matching(affected_predicates, ["predicate_address"])
            .groupBy("predicate_address")
            .agg(
                count("*").alias("use_count"),
                F.max("block_height").alias("last_height"),
            )
        )
        self._register.merge(
            union_all([affected_predicates.rows, counts_df]), self._combine
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("predicate_address").agg(
            *alias_columns(
                first_use=F.min("first_use"),
                use_count=F.max("use_count"),
                last_height=F.max("last_height"),
                inserted=bool_and("inserted"),
            )
        )


def predicate_blobs(blocks: DataFrame) -> DataFrame:
    """Return each predicate address with the code hash of its first use, and its blob and upload from `link_blobs`."""
    return link_blobs(
        _get_first_uses(predicate_uses(blocks)), blob_uploads(blocks)
    ).drop("block_time", "loader_id")
