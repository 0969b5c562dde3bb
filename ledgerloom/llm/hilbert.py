"""Hilbert curve sort keys that place documents with similar words close together."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from ledgerloom.llm import ragged
from ledgerloom.llm.words import Words

DIMENSIONS = 6
BITS = 10


def compute_curve_keys(words: Words) -> np.ndarray:
    """Return each text's Hilbert index. It depends only on that text; all texts without words get the same index."""
    points = random_projection(words)
    norms = np.sqrt(sum(axis * axis for axis in points))
    grid_coords = (points / np.maximum(norms, 1) + 1) / 2 * ((1 << BITS) - 1)
    return hilbert_index(np.rint(grid_coords).astype(np.int64), BITS)


def random_projection(words: Words) -> np.ndarray:
    """Return a random projection of the hashed word counts, with one row per dimension and one column per text.

    A word's hash bytes serve as its projection vector, so the projection matrix is never stored. Long words are
    down-weighted because they tend to be rare, and rare words only add noise in so few dimensions.
    """
    directions = (
        words.distinct_hashes.astype("<u8").view(np.int8).reshape(-1, 8).T[:DIMENSIONS]
    )
    weights = 64 // (pc.utf8_length(words.distinct).to_numpy() + 1)
    # Adding 0.5 centres the bytes on zero, and multiples of 0.5 sum exactly in floating point.
    return np.array(
        [
            ragged.segment_sums(((axis + 0.5) * weights)[words.codes], words.offsets)
            for axis in directions
        ]
    )


def hilbert_index(grid_coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given one row of `bits`-bit coordinates per dimension.

    This is a vectorised version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = grid_coords.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(grid_coords.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis >> bit) ^ index) & 1)
    return index
