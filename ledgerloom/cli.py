"""Command-line interface for long-running jobs, scheduled jobs and named queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from ledgerloom.catalog import discover_queries
from ledgerloom.lake import catalog
from ledgerloom.lake.export import backfill, lost_heights
from ledgerloom.lake.formats import FORMATS
from ledgerloom.lake.mirror import synchronize
from ledgerloom.lake.ranges import BATCH_SIZE
from ledgerloom.lake.schema import TABLES
from ledgerloom.lake.store import Lake, LakeError
from ledgerloom.lake.times import read_time_range
from ledgerloom.lake.versions import read_all_versions
from ledgerloom.lake.watch import ExportMonitor
from ledgerloom.lookups import requests
from ledgerloom.lookups.index import KeyCounts
from ledgerloom.lookups.search import PARTY_COLUMNS, SearchLayout
from ledgerloom.operators.grouping import union_with_label
from ledgerloom.quality.repair import repair_history
from ledgerloom.relational.by_transaction import TransactionStore
from ledgerloom.relational.store import HistoryStore
from ledgerloom.session import build_session
from ledgerloom.sources import history
from ledgerloom.sources.feed import deduplicate_blocks, read_deliveries
from ledgerloom.sources.history import ID_FIELDS, History
from ledgerloom.sources.tables import LOOKUP_REQUESTS
from ledgerloom.streaming.envelopes import EnvelopePublisher
from ledgerloom.streaming.history_load import start_history_stream
from ledgerloom.streaming.lake_export import start_lake_export_stream
from ledgerloom.streaming.replays import DEFAULT_WATERMARK_DELAY, StreamDeduplicator
from ledgerloom.streaming.runner import TriggerConfig

Arguments = argparse.Namespace

# Wide enough to show a full ID or path.
_TRUNCATE_WIDTH = 200

_DERIVED_STORES = {"by-transaction": TransactionStore, "search-layout": SearchLayout}


def export(arguments: Arguments) -> None:
    """Export landed blocks to the lake in full, gap-free batches, resuming from the saved height."""
    lake = _lake(arguments)
    options = {
        "checkpoint": arguments.checkpoint,
        "pace": _build_trigger_options(arguments),
        "watched": arguments.watch,
    }
    query = start_lake_export_stream(
        arguments.source,
        lake,
        arguments.starting_block,
        arguments.batch_size,
        **options,
    )
    query.awaitTermination()
    print(f"saved height: {lake.saved_height()}")


def export_status(arguments: Arguments) -> None:
    """Show an export's latest progress, unresolved gaps, and the heights that need redelivery."""
    lake = _lake(arguments)
    monitor = ExportMonitor(lake)
    monitor.progress().orderBy("writer", "portion", ascending=False).show(
        arguments.rows
    )
    monitor.holes().filter("closed_at IS NULL").orderBy("expected_height").show(
        arguments.rows
    )
    for first, last in lost_heights(lake):
        print(f"deliver again: {first} to {last}")


def mirror(arguments: Arguments) -> None:
    """Synchronize a mirror with the lake, rewriting only the ranges whose digests differ."""
    lake = _lake(arguments)
    mirror_lake = Lake(
        lake.spark,
        arguments.mirror,
        arguments.prefix,
        arguments.network,
        arguments.mirror_format,
    )
    _write_or_show(
        synchronize(lake, mirror_lake, reread=arguments.reread).filter(
            "action != 'kept'"
        ),
        arguments,
    )


def read_by_time(arguments: Arguments) -> None:
    """Read a lake table for a time interval, scanning only the block ranges that overlap it."""
    _write_or_show(
        read_time_range(
            _lake(arguments), arguments.table, arguments.start, arguments.end
        ),
        arguments,
    )


def check_schemas(arguments: Arguments) -> None:
    """List lake files that are incompatible with the current schema, with the offending field for each."""
    incompatible_by_table = {
        table: read_all_versions(_lake(arguments), table).incompatible
        for table in TABLES
    }
    _write_or_show(union_with_label(incompatible_by_table, "table_name"), arguments)


def backfill_range(arguments: Arguments) -> None:
    """Export a bounded range of landed blocks to the lake in evenly sized ranges."""
    lake = _lake(arguments)
    blocks_df = deduplicate_blocks(read_deliveries(lake.spark, arguments.source))
    backfill(
        blocks_df,
        lake,
        arguments.starting_block,
        arguments.last_block,
        arguments.batch_size,
    )


def await_height(arguments: Arguments) -> None:
    """Wait until the lake's saved height reaches the target height."""
    print(
        f"saved height: {_lake(arguments).await_height(arguments.height, arguments.timeout)}"
    )


def inspect_lakes(arguments: Arguments) -> None:
    """Show the resume heights, gaps and overlaps of all lakes in a directory."""
    lake_catalog = catalog.build_catalog(build_session(), arguments.lake)
    for report in (catalog.resume_heights, catalog.coverage_problems):
        report(lake_catalog).show(arguments.rows, truncate=False)


def load_history(arguments: Arguments) -> None:
    """Load landed blocks into the relational history."""
    store = HistoryStore(build_session(), arguments.store)
    if arguments.import_from:
        store.import_history(History.read(store.spark, arguments.import_from))
    start_history_stream(
        arguments.source, store, pace=_build_trigger_options(arguments)
    ).awaitTermination()


def publish_json(arguments: Arguments) -> None:
    """Publish each landed block once, as a single JSON message."""
    publisher = EnvelopePublisher(
        build_session(), arguments.target, arguments.chain_id, arguments.namespace
    )
    publisher.follow(
        arguments.source, _build_trigger_options(arguments)
    ).awaitTermination()


def drop_replays(arguments: Arguments) -> None:
    """Deduplicate the landed rows of a history table, storing each exactly once."""
    table = history.TABLES[arguments.table]
    watermark_delay = timedelta(seconds=arguments.horizon)
    deduplicator = StreamDeduplicator(
        build_session(), arguments.target, table.schema, table.key, watermark_delay
    )
    deduplicator.follow(
        arguments.source, _build_trigger_options(arguments)
    ).awaitTermination()


def store_by_transaction(arguments: Arguments) -> None:
    """Write the history in a layout optimized for ID lookups and shuffle-free joins."""
    TransactionStore(build_session(), arguments.output).write(
        History.read(build_session(), arguments.data_dir)
    )


def fetch(arguments: Arguments) -> None:
    """Show the transactions with the given IDs, and their inputs, outputs and receipts."""
    for entity, df in (
        TransactionStore(build_session(), arguments.store)
        .fetch(arguments.ids, arguments.by)
        .items()
    ):
        print(entity)
        df.show(arguments.rows, truncate=_TRUNCATE_WIDTH)


def lay_out(arguments: Arguments) -> None:
    """Write inputs, outputs and receipts in a layout optimized for searches by party, asset and height."""
    SearchLayout(build_session(), arguments.output).write(
        History.read(build_session(), arguments.data_dir)
    )


def search(arguments: Arguments) -> None:
    """Query a search layout by party, asset or height range."""
    filters = {
        "party": arguments.party,
        "asset_id": arguments.asset,
        "heights": arguments.heights,
    }
    _write_or_show(
        SearchLayout(build_session(), arguments.layout).search(
            arguments.table, **filters
        ),
        arguments,
    )


def follow_copy(arguments: Arguments) -> None:
    """Add landed blocks to a copy of the history that store-by-transaction or lay-out wrote."""
    store = _DERIVED_STORES[arguments.kind](build_session(), arguments.store)
    start_history_stream(
        arguments.source, store, pace=_build_trigger_options(arguments)
    ).awaitTermination()


def count_keys(arguments: Arguments) -> None:
    """Refresh the stored per-key row counts of the history tables."""
    spark = build_session()
    for table, segments in (
        KeyCounts(spark, arguments.counts)
        .refresh(History.read(spark, arguments.data_dir))
        .items()
    ):
        print(f"{table}: {len(segments)} segments counted")


def answer_requests(arguments: Arguments) -> None:
    """Compute the next page or the backlog for each paginated request in a data directory."""
    spark = build_session()
    requests_df = LOOKUP_REQUESTS.read(spark, arguments.data_dir).filter(
        "entity != 'blocks'"
    )
    counts = KeyCounts(spark, arguments.counts) if arguments.counts else None
    handler = requests.backlog if arguments.backlog else requests.pages
    _write_or_show(
        handler(requests_df, History.read(spark, arguments.data_dir), counts=counts),
        arguments,
    )


def repair(arguments: Arguments) -> None:
    """Write schema-conforming history tables to a new data directory and quarantine invalid rows."""
    outcomes_df = repair_history(
        History.read(build_session(), arguments.data_dir), arguments.output
    )
    outcomes_df.groupBy("table_name").pivot("outcome").sum("row_count").show()


def run_query(arguments: Arguments) -> None:
    """Run a named query over a data directory, and show its result or write it as Parquet."""
    _write_or_show(
        discover_queries()[arguments.name](build_session(), arguments.data_dir),
        arguments,
    )


def list_queries(_arguments: Arguments) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=_TRUNCATE_WIDTH)


def _lake(arguments: Arguments) -> Lake:
    return Lake(
        build_session(),
        arguments.lake,
        arguments.prefix,
        arguments.network,
        arguments.format,
    )


def _build_trigger_options(arguments: Arguments) -> TriggerConfig:
    return TriggerConfig(arguments.interval, arguments.max_files, arguments.max_bytes)


def _build_parser() -> argparse.ArgumentParser:
    lake_opts, source_opts, batch_opts, trigger_opts, display_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake_opts.add_argument(
        "--lake", required=True, help="folder or bucket that holds the lakes"
    )
    lake_opts.add_argument("--prefix", default="v1")
    lake_opts.add_argument(
        "--network",
        default="mainnet",
        help="staging means devnet, and an unknown name local",
    )
    lake_opts.add_argument(
        "--format",
        choices=FORMATS,
        help="default: avro where Spark can write it, else parquet",
    )
    source_opts.add_argument(
        "--source", required=True, help="folder in which block files land"
    )
    batch_opts.add_argument(
        "--starting-block",
        type=int,
        required=True,
        help="the export begins after this height",
    )
    batch_opts.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="heights per range"
    )
    trigger_opts.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "30 seconds"',
    )
    trigger_opts.add_argument(
        "--max-files", type=int, help="most landed files to take at once"
    )
    trigger_opts.add_argument(
        "--max-bytes",
        type=int,
        default=TriggerConfig.max_bytes,
        help="without --max-files: most bytes at once",
    )
    display_opts.add_argument("--rows", type=int, default=20, help="rows to show")
    result_opts = argparse.ArgumentParser(add_help=False, parents=[display_opts])
    result_opts.add_argument(
        "--output", help="new folder for the result, which is then not shown"
    )
    rewrite_opts = argparse.ArgumentParser(add_help=False)
    rewrite_opts.add_argument("data_dir", help="folder of the hist_* tables")
    rewrite_opts.add_argument(
        "--output", required=True, help="new folder for the written tables"
    )

    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Arguments], None],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    export_parser = add_command(
        "export", export, source_opts, lake_opts, batch_opts, trigger_opts
    )
    export_parser.add_argument(
        "--watch",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="report for status",
    )
    export_parser.add_argument(
        "--checkpoint", help="a standby's own folder for the stream's checkpoint"
    )
    add_command("status", export_status, lake_opts, display_opts)
    add_command(
        "backfill", backfill_range, source_opts, lake_opts, batch_opts
    ).add_argument("--last-block", type=int, required=True)
    await_parser = add_command("await-height", await_height, lake_opts)
    await_parser.add_argument("height", type=int)
    await_parser.add_argument("--timeout", type=float, default=600, help="seconds")
    add_command("inspect", inspect_lakes, lake_opts, display_opts)
    mirror_parser = add_command("mirror", mirror, lake_opts, result_opts)
    mirror_parser.add_argument(
        "--mirror", required=True, help="folder or bucket that holds the copy"
    )
    mirror_parser.add_argument("--mirror-format", choices=FORMATS)
    mirror_parser.add_argument(
        "--reread",
        action="store_true",
        help="take all digests anew, to find decayed files",
    )
    read_parser = add_command("read-by-time", read_by_time, lake_opts, result_opts)
    read_parser.add_argument("table", choices=TABLES)
    read_parser.add_argument("start", type=int, help="unix seconds")
    read_parser.add_argument("end", type=int, help="unix seconds, inclusive")
    add_command("check-schemas", check_schemas, lake_opts, result_opts)
    load_parser = add_command("load-history", load_history, source_opts, trigger_opts)
    load_parser.add_argument(
        "--store", required=True, help="folder of the relational history"
    )
    load_parser.add_argument(
        "--import-from", help="data folder whose hist_* tables are copied in first"
    )
    publish_parser = add_command(
        "publish-json", publish_json, source_opts, trigger_opts
    )
    publish_parser.add_argument(
        "--target", required=True, help="folder for the JSON lines"
    )
    publish_parser.add_argument("--chain-id", type=int, default=0)
    publish_parser.add_argument("--namespace")
    dedup_parser = add_command("drop-replays", drop_replays, source_opts, trigger_opts)
    dedup_parser.add_argument("table", choices=history.TABLES)
    dedup_parser.add_argument(
        "--target", required=True, help="folder of the stored table"
    )
    dedup_parser.add_argument(
        "--horizon",
        type=float,
        default=DEFAULT_WATERMARK_DELAY.total_seconds(),
        help="seconds to remember a key",
    )
    add_command("repair-history", repair, rewrite_opts)
    add_command("store-by-transaction", store_by_transaction, rewrite_opts)
    fetch_parser = add_command("fetch", fetch, display_opts)
    fetch_parser.add_argument("store", help="folder that store-by-transaction wrote")
    fetch_parser.add_argument("ids", nargs="+")
    fetch_parser.add_argument("--by", choices=ID_FIELDS, default="tx_id")
    add_command("lay-out", lay_out, rewrite_opts)
    search_parser = add_command("search", search, result_opts)
    search_parser.add_argument("layout", help="folder that lay-out wrote")
    search_parser.add_argument("table", choices=PARTY_COLUMNS)
    search_parser.add_argument("--party", help="an address or contract")
    search_parser.add_argument("--asset")
    search_parser.add_argument(
        "--heights", type=int, nargs=2, metavar=("FIRST", "LAST")
    )
    follow_parser = add_command("follow-copy", follow_copy, source_opts, trigger_opts)
    follow_parser.add_argument("kind", choices=_DERIVED_STORES)
    follow_parser.add_argument("store", help="folder of the copy")
    count_parser = add_command("count-keys", count_keys)
    count_parser.add_argument("data_dir", help="folder of the hist_* tables")
    count_parser.add_argument(
        "--counts", required=True, help="folder of that history's counts"
    )
    requests_parser = add_command("answer-requests", answer_requests, result_opts)
    requests_parser.add_argument(
        "data_dir", help="folder of the hist_* tables and lookup_requests"
    )
    requests_parser.add_argument("--counts", help="folder that count-keys keeps")
    requests_parser.add_argument(
        "--backlog",
        action="store_true",
        help="count the rows after each cursor instead",
    )
    query_parser = add_command("query", run_query, result_opts)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="folder of the input tables")
    add_command("list", list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(arguments)
    except LakeError as error:
        raise SystemExit(f"ledgerloom: {error}") from error
