"""Target sizes for output files."""

from __future__ import annotations

MAX_FILE_BYTES = 100 * 1024 * 1024


def ceil_div(dividend: int, divisor: int) -> int:
    """Divide and round up. The result is exact for integers of any size."""
    return -(-dividend // divisor)


def usual_file_bytes(_total_bytes: int) -> int:
    """Return the default target file size, regardless of table size."""
    return MAX_FILE_BYTES


def spread_file_bytes(total_bytes: int) -> int:
    """Return a target file size of one twentieth of the table, capped at `MAX_FILE_BYTES`."""
    return min(MAX_FILE_BYTES, ceil_div(total_bytes, 20))
