"""Incrementally synchronize a mirror with its source lake, at a cost proportional to the differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lit,
    unhex,
    when,
)

from ledgerloom.functions.columns import alias_columns, coalesce_zero
from ledgerloom.lake.digests import EMPTY_DIGEST, digests, fingerprint
from ledgerloom.lake.ranges import RANGE_COLUMNS, iter_range_groups
from ledgerloom.lake.schema import TABLES
from ledgerloom.lake.store import Lake, LakeError
from ledgerloom.operators.grouping import union_all, union_with_label
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.tables import empty_dataframe

_ROW_DIFF_SCHEMA = (
    "range_start BIGINT, range_end BIGINT, missing_rows BIGINT, extra_rows BIGINT"
)


def synchronize(lake: Lake, mirror: Lake, *, reread: bool = False) -> DataFrame:
    """Update the mirror's ranges and saved height to match the lake, and return a report per table and range.

    Tables with matching digests are skipped. Otherwise, rows are compared and copied only in the ranges
    whose digests differ. Digests are persisted on both sides, so a range is rescanned only if it was
    rewritten or `reread` is set. The lake and the mirror may use different file formats.

    A failed run leaves every range readable, with either its old or new rows, and the next run completes the sync.
    The height is saved last. A mirror whose range boundaries differ from the lake's is rejected.

    The `action` is `kept`, `copied` if the mirror had no rows in the range, `replaced`, or `withdrawn` if only
    the mirror had the range. `missing_rows` counts unmatched lake rows and `extra_rows` unmatched mirror rows.
    """
    saved_height = lake.saved_height()
    reports = run_in_parallel(
        lake.spark,
        lambda table: _synchronize_table(lake, mirror, table, reread),
        TABLES,
    )
    if saved_height is not None and saved_height != mirror.saved_height():
        mirror.save_height(saved_height)
    return union_with_label(dict(zip(TABLES, reports)), "table_name")


def _synchronize_table(lake: Lake, mirror: Lake, table: str, reread: bool) -> DataFrame:
    source_digests, digests_before = run_in_parallel(
        lake.spark, lambda side: digests(side, table, reread=reread), (lake, mirror)
    )
    comparison = source_digests.ranges.toDF(
        *RANGE_COLUMNS, "lake_rows", "lake_digest"
    ).join(
        digests_before.ranges.toDF(*RANGE_COLUMNS, "rows_before", "digest_before"),
        list(RANGE_COLUMNS),
        "full",
    )
    digests_match = equal_null("lake_digest", "digest_before")
    digests_after = digests_before
    row_diffs = [empty_dataframe(lake.spark, _ROW_DIFF_SCHEMA)]
    if source_digests.table != digests_before.table:
        comparison = checkpoint(comparison)
        for ranges in iter_range_groups(
            comparison.filter(isnotnull("lake_digest") & ~digests_match)
        ):
            source_rows = lake.read_ranges(table, ranges)
            row_diffs.append(
                checkpoint(
                    _count_unmatched_rows(
                        source_rows, mirror.read_ranges(table, ranges)
                    )
                )
            )
            mirror.write_ranges(table, source_rows, ranges)
        for ranges in iter_range_groups(comparison.filter(isnull("lake_digest"))):
            run_in_parallel(
                lake.spark,
                lambda heights: mirror.withdraw_range(table, heights),
                ranges,
            )
        if (digests_after := digests(mirror, table)).table != source_digests.table:
            raise LakeError(
                f"{lake.folder}/{table} changed while it was copied; synchronize again"
            )

    is_mirror_only = isnull("lake_digest")
    report_columns = alias_columns(
        batch_start="range_start",
        action=when(digests_match, "kept")
        .when(is_mirror_only, "withdrawn")
        .when(coalesce_zero("rows_before") == 0, "copied")
        .otherwise("replaced"),
        lake_rows=coalesce_zero("lake_rows"),
        rows_before=coalesce_zero("rows_before"),
        rows_after=coalesce_zero("row_count"),
        missing_rows=coalesce_zero("missing_rows"),
        extra_rows=when(is_mirror_only, col("rows_before")).otherwise(
            coalesce_zero("extra_rows")
        ),
        lake_digest=coalesce("lake_digest", lit(EMPTY_DIGEST)),
        digest_before=coalesce("digest_before", lit(EMPTY_DIGEST)),
    )
    for range_stats in (digests_after.ranges, union_all(row_diffs)):
        comparison = comparison.join(range_stats, list(RANGE_COLUMNS), "left")
    return comparison.select(*report_columns)


def _count_unmatched_rows(source_rows: DataFrame, mirror_rows: DataFrame) -> DataFrame:
    """Count each side's unmatched rows per range, matching equal rows one-to-one. Only fingerprints are shuffled."""
    fingerprints = union_all(
        df.select(
            *RANGE_COLUMNS,
            *alias_columns(fingerprint=unhex(fingerprint(df)), surplus=lit(sign)),
        )
        for df, sign in ((source_rows, -1), (mirror_rows, 1))
    )
    count_diffs = fingerprints.groupBy(*RANGE_COLUMNS, "fingerprint").agg(
        F.sum("surplus").alias("surplus")
    )
    missing_count, extra_count = (
        F.sum(greatest(sign * col("surplus"), lit(0))) for sign in (-1, 1)
    )
    return count_diffs.groupBy(*RANGE_COLUMNS).agg(
        *alias_columns(missing_rows=missing_count, extra_rows=extra_count)
    )
