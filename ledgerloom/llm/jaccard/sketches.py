"""Parity sketches of shingle sets.

A sketch is an array of 64-bit segments. Each shingle is XORed into one segment, flipping one of the low 32 bits
and mixing its hash into the high 32. Shingles shared by two sets cancel out, which gives two lower bounds on the
size of their symmetric difference:

- the Hamming distance between the low halves;
- the number of segments that differ, where the high halves guard against accidental collisions.

Sets of similar size use the same number of segments, which exceeds the maximum symmetric difference of a similar
pair. By the pigeonhole principle, similar sets therefore share at least one segment.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from ledgerloom.llm import ragged
from ledgerloom.llm.tasks import Columns, map_texts
from ledgerloom.llm.words import Words, window_hashes

PARITY_BITS = 0xFFFFFFFF

# Extra segments above the pigeonhole minimum let a document skip segments that are empty or only boilerplate.
EXTRA_SEGMENT_RATIO = 0.25
EXTRA_SEGMENTS = 16
# Fraction of a sketch screened beyond that minimum. Higher values prune more sketches but increase the shuffle.
SCREENING_MARGIN = 0.1

_SKETCH_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, set_digest BINARY, text_bytes BIGINT, band INT, is_home BOOLEAN, "
    "allowance BIGINT, screened INT, sketch ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold: two texts are similar if they share at least `percent` of the union of their shingle sets.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than `shingle_words` words forms
    a single shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of unhashed shingles in `text`."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def overlap(self, left: set, right: set) -> tuple[int, int] | None:
        """Return the intersection and union sizes of two sets, or None if they are not similar."""
        n_shared = len(left & right)
        n_union = len(left) + len(right) - n_shared
        return (n_shared, n_union) if 100 * n_shared >= self.percent * n_union else None

    def allowance(
        self, size: int | np.ndarray, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the maximum symmetric difference at which sets of these sizes are still similar."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def largest_partner(self, size: int) -> int:
        """Return the maximum size of a set that can be similar to a set of the given size."""
        return 100 * size // self.percent

    @cached_property
    def band_tops(self) -> list[int]:
        """The maximum set size in each band. A band spans the square of the maximum size ratio of a similar pair."""
        upper_bounds = [0]
        while upper_bounds[-1] < 1 << 40:
            upper_bounds.append(
                max(
                    self.largest_partner(self.largest_partner(upper_bounds[-1] + 1)),
                    upper_bounds[-1] * 5 // 4,
                )
            )
        return upper_bounds

    def bands(self, size: int) -> range:
        """Return the bands of a set and its largest possible match. A pair is compared in its larger set's band."""
        return range(
            bisect_left(self.band_tops, size),
            bisect_left(self.band_tops, self.largest_partner(size)) + 1,
        )

    def segments(self, band: int) -> int:
        """Return the number of segments per sketch in a band."""
        max_size = self.band_tops[band]
        return (
            math.ceil(self.allowance(max_size, max_size) * (1 + EXTRA_SEGMENT_RATIO))
            + EXTRA_SEGMENTS
        )


def sketch_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one sketch row per document and band, with `is_home` marking the document's own band.

    Materialise the result before using `sketch_id`, which is non-deterministic.

    `allowance` bounds the symmetric difference to any match in the band, and `set_digest` is a 128-bit hash of
    the whole set. The prefix of `screened` segments contains `allowance + k` non-empty segments, where k is fixed
    per band. The first k common segments of a similar pair fall within both prefixes, so a sketch has no match
    if more than `allowance` of its non-empty prefix segments appear in no other sketch's prefix.
    """

    def sketch_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        shingle_sets = shingle_hashes(texts, similarity.shingle_words)
        rows = [
            {"doc_id": doc_id, "text_bytes": text_bytes, **row}
            for doc_id, text_bytes, hashes in zip(
                doc_ids.to_pylist(), pc.binary_length(texts).to_pylist(), shingle_sets
            )
            for row in _sketch_rows(hashes, similarity)
        ]
        return {name: [row[name] for row in rows] for name in rows[0]}

    return map_texts(docs, sketch_batch, _SKETCH_SCHEMA).withColumn(
        "sketch_id", monotonically_increasing_id()
    )


def shingle_hashes(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle hashes of each text in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.distinct_hashes[words.codes]
    window_counts = np.maximum(words.counts - shingle_words + 1, 0)
    windows = window_hashes(
        word_hashes,
        ragged.concat_ranges(words.offsets[:-1], window_counts),
        shingle_words,
    )
    for i, (start, end) in enumerate(
        pairwise(ragged.lengths_to_offsets(window_counts).tolist())
    ):
        if start < end:
            sorted_hashes = np.sort(windows[start:end])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
        elif words.counts[i]:
            yield window_hashes(word_hashes, words.offsets[i : i + 1], words.counts[i])
        else:
            yield windows[:0]


def parity_sketch(hashes: np.ndarray, n_segments: int) -> np.ndarray:
    """XOR distinct hashes into segments. Bits 0-4 of a hash select its parity bit, and bits 5-31 its segment."""
    hashes = hashes.view(np.int64)
    low_bits = hashes & PARITY_BITS
    sketch = np.zeros(n_segments, np.int64)
    np.bitwise_xor.at(
        sketch,
        ((low_bits >> 5) * n_segments) >> 27,
        (hashes ^ low_bits) | (1 << (low_bits & 31)),
    )
    return sketch


def _sketch_rows(
    hashes: np.ndarray, similarity: Similarity
) -> Iterator[dict[str, object]]:
    size = len(hashes)
    bands = similarity.bands(size)
    for band in bands:
        max_difference = similarity.allowance(
            size, min(similarity.largest_partner(size), similarity.band_tops[band])
        )
        sketch = parity_sketch(hashes, similarity.segments(band))
        suffix_indices = np.flatnonzero(sketch)[
            max_difference + math.ceil(len(sketch) * SCREENING_MARGIN) :
        ]
        yield {
            "n_shingles": size,
            "set_digest": xxhash.xxh3_128_digest(hashes),
            "band": band,
            "is_home": band == bands.start,
            "allowance": max_difference,
            "screened": suffix_indices[0] if len(suffix_indices) else len(sketch),
            "sketch": sketch,
        }
