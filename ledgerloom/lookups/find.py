"""Run a single lookup against one history table. For batch lookups, see `lookups.requests`."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from ledgerloom.functions.cursors import cursor
from ledgerloom.sources.history import PLACES, TABLES, History


def find_rows(
    history: History,
    table: str,
    where: Column | None = None,
    *,
    heights: tuple[int, int] | None = None,
    after: str | None = None,
    before: str | None = None,
    newest_first: bool = False,
    limit: int | None = None,
    **equality_filters: object,
) -> DataFrame:
    """Return a table's matching rows in chain order, deduplicated and with a `cursor` column.

    Rows must satisfy `where` and `equality_filters`, fall within the inclusive `heights` range, and lie
    strictly between the `after` and `before` cursors. A cursor may be a prefix: "1042" refers to that entire
    block. All predicates are pushed down to the scan, and `limit` replaces the full sort with a top-k query.
    """
    position_cols = PLACES[table]
    conditions = [col(name) == value for name, value in equality_filters.items()]
    if where is not None:
        conditions.append(where)
    if heights is not None:
        conditions.append(col("block_height").between(*heights))
    if after is not None:
        cursor_values, row_position, bound = _cursor_comparison_operands(
            position_cols, after
        )
        conditions += [col("block_height") >= cursor_values[0], row_position > bound]
    if before is not None:
        cursor_values, row_position, bound = _cursor_comparison_operands(
            position_cols, before
        )
        conditions += [col("block_height") <= cursor_values[0], row_position < bound]

    df = history.rows(table)
    for condition in conditions:
        df = df.filter(condition)
    sort_cols = list(dict.fromkeys([*position_cols, *TABLES[table].key]))
    ordered = df.withColumn("cursor", cursor(*position_cols)).orderBy(
        sort_cols, ascending=not newest_first
    )
    return ordered if limit is None else ordered.limit(limit)


def _cursor_comparison_operands(
    position_cols: tuple[str, ...], cursor_text: str
) -> tuple[list[int], Column, Column]:
    """Parse a cursor and return its values, plus the row position and the cursor as equal-length array columns."""
    if not re.fullmatch(
        rf"[0-9]{{1,18}}(-[0-9]{{1,18}}){{0,{len(position_cols) - 1}}}", cursor_text
    ):
        raise ValueError(
            f"{cursor_text!r} is not a cursor of {'-'.join(position_cols)}"
        )
    cursor_values = [int(part) for part in cursor_text.split("-")]
    return (
        cursor_values,
        array(*position_cols[: len(cursor_values)]),
        lit(cursor_values).cast("array<long>"),
    )
