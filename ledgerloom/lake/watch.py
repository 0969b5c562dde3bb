"""Monitor the block arrivals, height gaps and progress of a running export.

A height is *missing* if it has not arrived, *late* if a greater height arrived strictly earlier, and *in order*
otherwise. A *gap* is a maximal run of missing or late heights: the export expected the first of them and received the
height after the last. All of this is derived from the blocks' `received_at`, so the result does not depend on read
order, replays or which exporter reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    shiftright,
    struct,
    unix_micros,
    when,
)

from ledgerloom.functions.columns import alias_columns, record
from ledgerloom.lake.export import lost_heights, get_resume_height
from ledgerloom.lake.store import Lake
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
)
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import checkpoint, checkpoint_with_metrics
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import literal_dataframe

# Arrivals and gaps are partitioned into segments of 2^16 heights.
SEGMENT_BITS = 16

_ARRIVALS_SCHEMA = "height BIGINT, received_at TIMESTAMP"
_GAPS_SCHEMA = """
    expected_height BIGINT, received_height BIGINT, opened_at TIMESTAMP, closed_at TIMESTAMP, late_heights BIGINT,
    missing_heights BIGINT"""
_PROGRESS_SCHEMA = """
    writer BIGINT, portion BIGINT, noted_at TIMESTAMP, blocks_seen BIGINT, blocks_saved BIGINT, blocks_waiting BIGINT,
    lost_heights BIGINT, saved_height BIGINT, highest_height BIGINT, waiting_since TIMESTAMP"""


class ExportMonitor:
    """Maintains an export's monitoring tables in the lake, where any process can read them at any time."""

    def __init__(self, lake: Lake) -> None:
        def open_table(name: str, schema: str, *key_columns: str) -> KeyedTable:
            segment = shiftright(key_columns[0], SEGMENT_BITS)
            return KeyedTable(
                lake.spark,
                f"{lake.folder}/_watch/{name}",
                schema,
                key_columns,
                segment,
                lake.storage,
            )

        self._lake = lake
        self._arrivals = open_table("arrivals", _ARRIVALS_SCHEMA, "height")
        self._holes = open_table("holes", _GAPS_SCHEMA, "expected_height")
        self._progress = open_table("progress", _PROGRESS_SCHEMA, "writer", "portion")
        self._origin_file = f"{lake.folder}/_watch/origin.txt"

    def holes(self) -> DataFrame:
        """Return all recorded gaps, with the columns of `find_height_gaps`. Open gaps have a null `closed_at`."""
        return self._holes.read().filter(isnotnull("received_height"))

    def progress(self) -> DataFrame:
        """Return the counts of distinct blocks seen, saved and waiting as of each `writer`'s input batch (`portion`).

        Export lag is `highest_height - saved_height` in blocks, or the time elapsed since `waiting_since`.
        `lost_heights` counts the heights that must be redelivered because their landed files expired.
        """
        return self._progress.read()

    def begin(self, starting_height: int) -> None:
        """Start monitoring from the export's resume height, unless an earlier exporter has already started."""
        if not self._lake.storage.exists(self._origin_file):
            self._lake.storage.write_small(
                self._origin_file,
                b"%d" % get_resume_height(self._lake, starting_height),
            )

    def enter(self, arrivals_df: DataFrame) -> None:
        """Upsert arrivals (`height`, `received_at`) and recompute the gaps they can affect, usually only the latest."""
        origin = self._origin()
        incoming = measure(
            _get_first_arrivals(arrivals_df.filter(col("height") > origin))
        )
        existing_df = self._arrivals.matching(incoming).toDF("known_height", "known_at")
        new_arrivals_df, metrics = checkpoint_with_metrics(
            incoming.rows.join(
                existing_df,
                expr("height = known_height AND received_at >= known_at"),
                "left_anti",
            ),
            lowest=F.min("height"),
            earliest=F.min(unix_micros("received_at")),
        )
        if metrics["lowest"] is None:
            return
        unaffected_height = self._unaffected_height(origin, **metrics)
        affected_df = checkpoint(
            _get_first_arrivals(
                union_all(
                    [
                        _read_above_height(self._arrivals, unaffected_height),
                        new_arrivals_df,
                    ]
                )
            )
        )
        gaps_df = find_height_gaps(affected_df, unaffected_height)
        previous_gaps_df = _read_above_height(self._holes, unaffected_height).filter(
            isnotnull("received_height")
        )
        joined_df = gaps_df.join(
            previous_gaps_df.select("expected_height", struct("*").alias("before")),
            "expected_height",
            "full",
        )
        # Upsert arrivals last, so that a retry still treats them as new if the job fails before then.
        self._holes.upsert(
            joined_df.filter(~struct(*gaps_df.columns).eqNullSafe(col("before"))),
            isnotnull("opened_at"),
        )
        self._arrivals.upsert(new_arrivals_df)

    def note_progress(self, writer: int, portion: int) -> None:
        """Upsert a `progress` row. It is derived from stored state, so replaying a batch does not double-count."""
        origin = self._origin()
        saved_height = self._lake.saved_height()
        committed_height = origin if saved_height is None else saved_height
        progress_columns = alias_columns(
            writer=lit(writer),
            portion=lit(portion),
            noted_at=current_timestamp(),
            blocks_seen=count("*") + (committed_height - origin),
            blocks_saved=lit(committed_height - origin),
            blocks_waiting=count("*"),
            lost_heights=lit(
                sum(height_range.size for height_range in lost_heights(self._lake))
            ),
            saved_height=lit(saved_height).cast("long"),
            highest_height=coalesce(F.max("height"), lit(saved_height)),
            waiting_since=F.min("received_at"),
        )
        self._progress.upsert(
            _read_above_height(self._arrivals, committed_height).agg(*progress_columns)
        )

    def _origin(self) -> int:
        return int(self._lake.storage.read_small(self._origin_file))

    def _unaffected_height(self, origin: int, lowest: int, earliest: int) -> int:
        """Return a height below which the new arrivals cannot change any gap.

        `lowest` is their minimum height and `earliest` their minimum arrival time, in Unix microseconds.
        The first arrival above any bound is always in order. If the new blocks are higher and arrived no earlier,
        they cannot make any lower height newly late. The lookback grows exponentially until that holds.
        """
        lookback = 1 << SEGMENT_BITS
        while lowest - lookback > origin:
            arrival = record(micros=unix_micros("received_at"), height="height")
            (first_arrival,) = (
                _read_above_height(self._arrivals, lowest - lookback)
                .agg(F.min(arrival))
                .first()
            )
            if (
                first_arrival
                and first_arrival.micros <= earliest
                and first_arrival.height < lowest
            ):
                return first_arrival.height
            lookback *= 4
        return origin


def find_height_gaps(arrivals_df: DataFrame, after: int) -> DataFrame:
    """Find the gaps in the heights above `after`, given one `received_at` per received `height`.

    A gap spans `[expected_height, received_height)`, and `opened_at` is when `received_height` arrived.
    `late_heights` counts the heights in the gap that have since arrived and `missing_heights` those that have not.
    Once none is missing, `closed_at` is the time of the last arrival.
    """
    # The earliest arrival among all greater heights is the next in-order height. `after` itself counts as in order.
    next_in_order = RunningAggregate(
        F.min, struct("received_at", "height"), inclusive=False
    )
    heights_df = union_all(
        [
            arrivals_df,
            literal_dataframe(
                arrivals_df.sparkSession, "height BIGINT", [{"height": after}]
            ),
        ]
    )
    running_df = add_running_aggregates(
        heights_df,
        order=["height"],
        bucket=bucket_by_number("height"),
        descending=True,
        following=next_in_order,
    )
    is_late = (col("following.received_at") < col("received_at")).eqNullSafe(True)
    intervals_df = running_df.groupBy(
        *alias_columns(
            received_height="following.height", opened_at="following.received_at"
        )
    ).agg(
        *alias_columns(
            expected_height=F.max(when(~is_late, col("height"))) + 1,
            late_heights=count_if(is_late),
            last_at=F.max("received_at"),
        )
    )
    missing_count = expr("received_height - expected_height - late_heights")
    return intervals_df.filter("expected_height < received_height").select(
        "expected_height",
        "received_height",
        "opened_at",
        *alias_columns(
            closed_at=when(missing_count == 0, col("last_at")),
            late_heights="late_heights",
            missing_heights=missing_count,
        ),
    )


def _get_first_arrivals(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("height").agg(F.min("received_at").alias("received_at"))


def _read_above_height(table: KeyedTable, height: int) -> DataFrame:
    """Read the rows whose first key column is greater than `height`, pruning lower segments."""
    return table.read(range(height >> SEGMENT_BITS, 2**63)).filter(
        col(table.key[0]) > height
    )
