"""Batch processing of history requests: validation, pagination, backlogs and time filters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    timestamp_seconds,
    unix_micros,
    when,
)

from ledgerloom.functions.columns import (
    alias_columns,
    coalesce_zero,
    map_values_by_lookup,
    record,
)
from ledgerloom.functions.cursors import parse_cursor
from ledgerloom.functions.integers import unsigned
from ledgerloom.functions.times import (
    subtract_duration,
    is_between,
    parse_unix_timestamp,
    extract_query_parameter,
    shift_timestamp,
)
from ledgerloom.lookups.blocks import HISTORY_LIMIT, tip_height
from ledgerloom.lookups.index import (
    INDEX_KEY,
    INDEXED_FIELDS,
    KeyCounts,
    build_table_entries,
)
from ledgerloom.lookups.paging import POSITION_COLUMNS, Paginator
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.ranking import rank_among
from ledgerloom.sources.history import PLACES, History

# The roles allowed to read history, and how many recent heights each can access. None means unlimited.
ROLE_LIMITS = {"ADMIN": None, "AMM": None, "BUILDER": HISTORY_LIMIT}
MAX_PAGE_SIZE = 100

# A time filter must fall within the years 1900 to 2200, given here in Unix seconds.
_VALID_EPOCH_SECONDS_RANGE = (-2_208_988_800, 7_289_654_399)
_RECENT_WINDOW = timedelta(days=2)

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a `verdict` column: `forbidden`, `bad_field`, `bad_cursor` or `ok`, whichever applies first."""
    is_indexed = map_values_by_lookup(
        "entity",
        {
            name: col("field_name").isin(*fields)
            for name, fields in INDEXED_FIELDS.items()
        },
    )
    expected_cursor_size = map_values_by_lookup(
        "entity", {name: len(PLACES[name]) for name in INDEXED_FIELDS}
    )
    is_valid_cursor = isnull("after_cursor") | array_size(
        parse_cursor("after_cursor")
    ).eqNullSafe(expected_cursor_size)
    verdict = (
        when(~col("api_role").isin(*ROLE_LIMITS), "forbidden")
        .when(isnull("field_value") | ~is_indexed.eqNullSafe(True), "bad_field")
        .when(~is_valid_cursor, "bad_cursor")
        .otherwise("ok")
    )
    return requests.withColumn("verdict", verdict)


def pages(
    requests: DataFrame,
    history: History,
    entities: Sequence[str] = tuple(INDEXED_FIELDS),
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Return the next page of each valid request for one of `entities`, with one row per 1-based `page_position`.

    Passing the history's precomputed `counts` avoids a full scan of its keys and does not affect the result.
    """
    pages_df = _build_history_paginator(requests, history, entities, counts).pages()
    return pages_df.select(
        "request_id",
        "page_position",
        "entity",
        *alias_columns(tx_id="row_id"),
        "cursor",
    )


def coin_pages(requests: DataFrame, coins: DataFrame, tip: int | None) -> DataFrame:
    """Like `pages`, but return unspent `coins` for each request for an address's outputs."""
    accepted_requests = _filter_accepted_requests(
        requests.filter("entity = 'outputs' AND field_name = 'to_address'"), tip
    )
    position_columns = {
        name: col(column).cast("long")
        for name, column in zip(POSITION_COLUMNS, PLACES["outputs"])
    }
    entry_columns = alias_columns(
        field_value="to_address",
        **position_columns,
        row_id="utxo_id",
        asset_id="asset_id",
        amount=unsigned("amount"),
    )
    pages_df = Paginator(
        accepted_requests,
        coins.filter("status = 'unspent'").select(*entry_columns),
        ["field_value"],
    ).pages()
    return pages_df.select(
        "request_id",
        "page_position",
        *alias_columns(utxo_id="row_id"),
        "cursor",
        "asset_id",
        "amount",
    )


def backlog(
    requests: DataFrame, history: History, counts: KeyCounts | None = None
) -> DataFrame:
    """Return each request's `verdict` and, if it is valid, the count and height range of the rows after its cursor."""
    remaining_df = _build_history_paginator(
        requests, history, tuple(INDEXED_FIELDS), counts
    ).remainders()
    return (
        validate_requests(requests)
        .join(remaining_df, "request_id", "left")
        .select(
            "request_id",
            "verdict",
            when(col("verdict") == "ok", coalesce_zero("remaining")).alias(
                "remaining_rows"
            ),
            "first_height",
            "last_height",
        )
    )


def _build_history_paginator(
    requests: DataFrame,
    history: History,
    entities: Sequence[str],
    counts: KeyCounts | None,
) -> Paginator:
    accepted_requests = _filter_accepted_requests(
        requests.filter(col("entity").isin(*entities)), tip_height(history)
    )
    # List each table's files once, so that its counts and entries come from the same snapshot.
    tables = {name: history.stored(name) for name in entities}
    entries = union_all(build_table_entries(df, name) for name, df in tables.items())
    counts_df = (
        None
        if counts is None
        else union_all(counts.read(name, df) for name, df in tables.items())
    )
    return Paginator(accepted_requests, entries, INDEX_KEY, counts_df)


def _filter_accepted_requests(requests: DataFrame, tip: int | None) -> DataFrame:
    pagination_columns = {
        "start": _start_position(tip),
        "page_size": least("page_size", lit(MAX_PAGE_SIZE)),
    }
    return (
        validate_requests(requests)
        .filter("verdict = 'ok'")
        .withColumns(pagination_columns)
    )


def _start_position(tip: int | None) -> Column:
    """Return the exclusive start position: the later of the cursor and the end of the last height hidden from the role."""
    cutoff_heights = {
        role: _HIGHEST if tip is None else tip - limit
        for role, limit in ROLE_LIMITS.items()
        if limit is not None
    }
    min_position = array(
        map_values_by_lookup("api_role", cutoff_heights).otherwise(_LOWEST),
        lit(_HIGHEST),
        lit(_HIGHEST),
    )
    return greatest(min_position, parse_cursor("after_cursor"))


def parse_request_timestamp() -> Column:
    """Parse a request's `timestamp=` parameter, returning null if it is missing, malformed or out of range."""
    timestamp = parse_unix_timestamp(
        extract_query_parameter("query_string", "timestamp")
    )
    return when(
        is_between(
            timestamp,
            *(timestamp_seconds(lit(bound)) for bound in _VALID_EPOCH_SECONDS_RANGE),
        ),
        timestamp,
    )


def time_filter_counts(requests: DataFrame, history: History) -> DataFrame:
    """Count the blocks that each kind of time filter would return for each request's `timestamp=` parameter.

    The filters are before, at and after the timestamp, within the following hour (inclusive and exclusive), and within
    two days of the request. Requests with a missing or invalid timestamp get `valid` set to false and null counts.
    """
    parsed_requests = requests.withColumn("from_time", parse_request_timestamp())
    parsed_requests = parsed_requests.withColumns(
        {
            "valid": isnotnull("from_time"),
            "until_time": shift_timestamp("from_time", 1, "hours"),
        }
    )

    # Each count is the difference between the cumulative block counts at two microsecond bounds.
    bounds = {
        "before_from": unix_micros("from_time") - 1,
        "through_from": unix_micros("from_time"),
        "before_until": unix_micros("until_time") - 1,
        "through_until": unix_micros("until_time"),
        "not_recent": unix_micros(subtract_duration("requested_at", _RECENT_WINDOW))
        - 1,
        "everything": lit(_HIGHEST),
    }
    probes = parsed_requests.filter("valid").select(
        "request_id",
        inline(
            array(
                *(
                    record(bound=lit(name), micros=micros)
                    for name, micros in bounds.items()
                )
            )
        ),
    )
    blocks = history.rows("blocks", "block_time").select(
        "block_height", unix_micros("block_time").alias("micros")
    )
    ranks = (
        rank_among(blocks, probes, ["micros"], ties=["block_height", "request_id"])
        .filter("is_probe")
        .groupBy("request_id")
        .agg(
            *(
                F.max(when(col("bound") == name, col("rank"))).alias(name)
                for name in bounds
            )
        )
    )
    return parsed_requests.join(ranks, "request_id", "left").selectExpr(
        "request_id",
        "valid",
        "from_time",
        "until_time",
        "before_from AS blocks_before",
        "through_from - before_from AS blocks_equal",
        "everything - through_from AS blocks_after",
        "through_until - before_from AS blocks_between",
        "before_until - through_from AS blocks_inside",
        "everything - not_recent AS blocks_recent",
    )
