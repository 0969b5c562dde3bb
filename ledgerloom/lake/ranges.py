"""Block height ranges used to partition, name and read lake files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, least, lit, lpad, pmod

from ledgerloom.functions.columns import ColumnOrName, as_column
from ledgerloom.plans.sizes import ceil_div
from ledgerloom.sources.heights import HeightRange

# Default number of heights per range.
BATCH_SIZE = 3600
RANGE_COLUMNS = ("range_start", "range_end")

# Maximum number of ranges collected to the driver at a time.
RANGES_AT_ONCE = 4096

# Range name format. Both bounds are inclusive and zero-padded so that names sort in height order.
RANGE_NAME_FORMAT = "%010d-%010d"
RANGE_NAME_PATTERN = "([0-9]{10})-([0-9]{10})"


def format_range_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Format a range's bounds as a zero-padded `first-last` name."""
    return concat_ws(
        "-",
        *(lpad(as_column(height).cast("string"), 10, "0") for height in (first, last)),
    )


def parse_ranges(names: Iterable[str]) -> list[HeightRange]:
    """Parse names into height ranges, skipping any that do not match the range name pattern."""
    matches = (re.fullmatch(RANGE_NAME_PATTERN, name) for name in names)
    return [HeightRange(int(match[1]), int(match[2])) for match in matches if match]


def iter_range_groups(
    ranges: DataFrame, pieces: int = 1
) -> Iterator[list[HeightRange]]:
    """Yield non-overlapping ranges in ascending groups of bounded size. Each group rescans `ranges`.

    `pieces` is the expected number of splits per range; higher values produce smaller groups.
    """
    group_size = ceil_div(RANGES_AT_ONCE, pieces)
    remaining = ranges = ranges.select(*RANGE_COLUMNS)
    while group := [
        HeightRange(*row) for row in remaining.orderBy("range_start").take(group_size)
    ]:
        yield group
        if len(group) < group_size:
            return
        remaining = ranges.filter(col("range_start") > group[-1].first)


@dataclass(frozen=True)
class RangeGrid:
    """Contiguous ranges of `width` heights starting at `first`. If set, `last` caps the final range."""

    first: int
    width: int = BATCH_SIZE
    last: int | None = None

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError(f"a range must hold at least one height, not {self.width}")
        if self.last is not None and self.last < self.first:
            raise ValueError(
                f"the height range {self.first} to {self.last} is descending"
            )

    @classmethod
    def over(cls, heights: HeightRange, width: int = BATCH_SIZE) -> RangeGrid:
        """Build a grid that covers exactly `heights`. An empty range produces a grid with no upper bound."""
        return cls(heights.first, width, heights.last if heights.size else None)

    def evened(self) -> RangeGrid:
        """Rebalance a bounded grid, reducing its width to avoid a small final range. The range count is unchanged."""
        height_count = self.last - self.first + 1
        return RangeGrid(
            self.first,
            ceil_div(height_count, ceil_div(height_count, self.width)),
            self.last,
        )

    def assign(self, rows: DataFrame, height: str) -> DataFrame:
        """Add `range_start` and `range_end` columns for the range containing each row's height."""
        start = col(height) - pmod(col(height) - self.first, lit(self.width))
        end = start + (self.width - 1)
        return rows.withColumns(
            {
                "range_start": start,
                "range_end": end if self.last is None else least(end, lit(self.last)),
            }
        )
