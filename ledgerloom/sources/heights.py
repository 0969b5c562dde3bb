"""Ranges of block heights."""

from __future__ import annotations

import operator
from bisect import bisect_right
from collections.abc import Iterable
from functools import reduce
from heapq import nlargest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


class HeightRange(NamedTuple):
    """An inclusive range of block heights from `first` to `last`."""

    first: int
    last: int

    @property
    def size(self) -> int:
        """The number of heights in the range."""
        return self.last - self.first + 1

    def middle_half(self) -> HeightRange:
        """Return the range with its lowest and highest quarters trimmed."""
        quarter = max(0, self.last - self.first) // 4
        return HeightRange(self.first + quarter, self.last - quarter)


class HeightSet:
    """A set of heights merged into sorted, non-adjacent `runs`. Input ranges may overlap and be unsorted."""

    def __init__(self, ranges: Iterable[tuple[int, int]]) -> None:
        self.runs: list[HeightRange] = []
        for first, last in sorted(ranges):
            if self.runs and first <= self.runs[-1].last + 1:
                self.runs[-1] = self.runs[-1]._replace(
                    last=max(last, self.runs[-1].last)
                )
            elif first <= last:
                self.runs.append(HeightRange(first, last))

    @property
    def span(self) -> HeightRange:
        """The range from the minimum to the maximum height, or an empty range if the set is empty."""
        return (
            HeightRange(self.runs[0].first, self.runs[-1].last)
            if self.runs
            else HeightRange(0, -1)
        )

    def overlaps(self, height_range: HeightRange) -> bool:
        """Return whether the set contains any height in the range."""
        index = bisect_right(self.runs, height_range.last, key=lambda run: run.first)
        return index > 0 and self.runs[index - 1].last >= height_range.first

    def without(self, other: HeightSet) -> HeightSet:
        """Return the set difference: the heights in this set that are not in `other`."""
        remaining = []
        for first, last in self.runs:
            for excluded in other.runs:
                if excluded.first <= last and excluded.last >= first:
                    remaining.append((first, excluded.first - 1))
                    first = excluded.last + 1
            remaining.append((first, last))
        return HeightSet(remaining)

    def may_hold(self, height_col: str, max_ranges: int = 32) -> Column:
        """Build a scan predicate covering all these heights. To limit its size, only the widest gaps are excluded."""
        return self.may_meet(height_col, height_col, max_ranges)

    def may_meet(self, min_col: str, max_col: str, max_ranges: int = 32) -> Column:
        """Like `may_hold`, but match rows whose range from `min_col` to `max_col` may overlap the set."""
        runs = self.runs
        splits = sorted(
            nlargest(
                max_ranges - 1,
                range(1, len(runs)),
                key=lambda i: runs[i].first - runs[i - 1].last,
            )
        )
        run_slices = zip([0, *splits], [*splits, len(runs)]) if runs else ()
        bounds = ((runs[start].first, runs[end - 1].last) for start, end in run_slices)
        predicates = (
            (col(max_col) >= first) & (col(min_col) <= last) for first, last in bounds
        )
        return reduce(operator.or_, predicates, lit(False))


def get_height_range(df: DataFrame, height_col: str = "height") -> HeightRange:
    """Return the range from the minimum to the maximum height, or an empty range if there are no rows."""
    min_height, max_height = df.agg(F.min(height_col), F.max(height_col)).first()
    return (
        HeightRange(0, -1)
        if min_height is None
        else HeightRange(min_height, max_height)
    )
